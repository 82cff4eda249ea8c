"""File and table sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Timestamps keep microseconds through JSON.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def write_json_chunked(df: DataFrame, directory: str, max_rows: int = 100) -> None:
    """Replace ``directory`` with JSON Lines files of at most ``max_rows`` rows each.

    Every task splits its rows into files of ``max_rows``; NULL values are left
    out of their records.
    """
    (df.write.mode("overwrite").option("maxRecordsPerFile", int(max_rows))
     .options(**JSON_OPTIONS).json(directory))


def append_json(df: DataFrame, directory: str) -> None:
    """Add JSON Lines files to ``directory``, keeping what is there."""
    df.write.mode("append").options(**JSON_OPTIONS).json(directory)


def read_json(spark: SparkSession, directory: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(directory)


def create_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def save_new_table(df: DataFrame, database: str, name: str) -> None:
    """Create a managed table in a database made on demand; fails if the table exists."""
    create_database(df.sparkSession, database)
    df.write.mode("errorifexists").format("parquet").saveAsTable(f"`{database}`.`{name}`")


def drop_database(spark: SparkSession, database: str) -> None:
    """Drop the database and, with it, every table it holds."""
    spark.sql(f"DROP DATABASE IF EXISTS `{database}` CASCADE")
