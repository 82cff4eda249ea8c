"""Batch file sources: CSV with a header, JSON Lines directories, catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscore.sources import records


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             long_columns: list[str] | None = None) -> DataFrame:
    """Read CSV with a header; infer types, or take ``schema`` and skip the inference pass.

    An empty field reads as NULL and ``NaN`` as NaN. ``long_columns`` are
    widened to bigint after inference (an integer column may infer as int).
    """
    reader = spark.read.option("header", True).option("nullValue", "").option("nanValue", "NaN")
    if schema is not None:
        return reader.schema(schema).csv(path)
    df = reader.option("inferSchema", True).csv(path)
    for c in long_columns or []:
        if c in df.columns:
            df = df.withColumn(c, F.col(c).cast("bigint"))
    return df


def read_json_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Lines of every file in a JSON Lines directory, with the file they came from."""
    return spark.read.text(directory).select(F.col("value").alias("line"),
                                             F.col("_metadata.file_path").alias("file_path"))


def json_schema(spark: SparkSession, directory: str) -> DataFrame:
    """Inferred schema of a JSON Lines directory: position, field, type.

    Field names are merged ignoring case; an empty directory is an error.
    """
    lines = read_json_lines(spark, directory)
    if lines.where(records.record_map(F.col("line")).isNotNull()).limit(1).count() == 0:
        raise ValueError(f"no JSON records in {directory}")
    return records.infer_schema_rows(lines)


def read_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """A catalog table by short name (in the current or given database) or ``db.name``."""
    qualified = f"{database}.{name}" if database and "." not in name else name
    if not spark.catalog.tableExists(qualified):
        raise LookupError(f"table {qualified} does not exist")
    return spark.table(qualified)
