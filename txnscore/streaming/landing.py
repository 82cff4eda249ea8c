"""Streams over landing directories of JSON Lines files.

Files are read as text so that each line is parsed by :mod:`txnscore.sources.records`
(case-insensitive fields, JSON-type-strict values, torn lines dropped), and
carry their file path and modification time: the file source admits files in
modification-time order, so later files always get later batches.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscore import fs
from txnscore.sources import records
from txnscore.streaming.core import foreach_batch, read_batches, run_available, write_batch_once

FILE_PATH = "file_path"
FILE_TIME = "file_time"


def landing_stream(spark: SparkSession, landing_dir: str, max_files: int | None = None) -> DataFrame:
    """Lines of new files: ``line``, ``file_path``, ``file_time``; at most ``max_files`` per batch."""
    reader = spark.readStream.format("text")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.load(landing_dir).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias(FILE_PATH),
        F.col("_metadata.file_modification_time").alias(FILE_TIME))


def file_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def stream_records(spark: SparkSession, landing_dir: str, schema: T.StructType, output_dir: str,
                   checkpoint: str, max_files: int | None = None) -> None:
    """Parse new files under a fixed schema into a Parquet file sink (exactly once)."""
    parsed = records.parse_records(landing_stream(spark, landing_dir, max_files), schema)
    run_available(parsed.writeStream.format("parquet").option("path", output_dir), checkpoint)


FILE_BATCH_SCHEMA = "file_name string, records bigint, batch_id bigint"


def stream_file_batches(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint: str,
                        max_files: int = 1) -> DataFrame:
    """Which micro-batch took each file, and how many records it held."""
    def write(batch: DataFrame, batch_id: int) -> None:
        is_record = records.record_map(F.col("line")).isNotNull()
        per_file = batch.groupBy(FILE_PATH).agg(F.count(F.when(is_record, 1)).alias("records"))
        write_batch_once(per_file.select(file_name(F.col(FILE_PATH)).alias("file_name"), "records"),
                         output_dir, batch_id)

    # One write reads the batch, so there is nothing to keep it for.
    run_available(landing_stream(spark, landing_dir, max_files).writeStream.foreachBatch(write), checkpoint)
    return read_batches(spark, output_dir, FILE_BATCH_SCHEMA).select("file_name", "batch_id", "records")


def stream_fanout(spark: SparkSession, landing_dir: str, schema: T.StructType, sinks: list[str],
                  checkpoint: str, max_files: int = 1, fmt: str = "parquet") -> None:
    """Write each micro-batch's records to several sinks, computing the batch once.

    Each sink holds one ``batch_id=N`` folder per batch; a batch retried after
    a failure between two writes, or replayed after a restart, is written to
    the sinks that lack it and skipped where it is complete.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        for sink in sinks:
            write_batch_once(batch, sink, batch_id, fmt, JSON_OPTIONS if fmt == "json" else None)

    parsed = records.parse_records(landing_stream(spark, landing_dir, max_files), schema)
    run_available(parsed.writeStream.foreachBatch(foreach_batch(write)), checkpoint)


# Timestamps keep microseconds through JSON.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def stored_schema(spark: SparkSession, landing_dir: str, schema_location: str,
                  hints: T.StructType | None = None) -> T.StructType:
    """Infer once (with type hints) and store; later calls reuse the stored schema."""
    path = f"{schema_location.rstrip('/')}/schema.json"
    if fs.exists(spark, path):
        return T.StructType.fromJson(json.loads(fs.read_text(spark, path)))
    lines = spark.read.text(landing_dir).withColumnRenamed("value", "line")
    rows = records.infer_schema_rows(lines).orderBy("position").collect()
    if not rows:
        raise ValueError(f"no JSON records to infer a schema from in {landing_dir}")
    schema = records.schema_from_rows(rows, hints)
    fs.write_text(spark, path, schema.json())
    return schema


def ingest_with_hints(spark: SparkSession, landing_dir: str, hints: T.StructType, schema_location: str,
                      output_dir: str, checkpoint: str, max_files: int | None = None) -> T.StructType:
    """Incremental ingest under a stored, never-evolving schema; later new fields are ignored."""
    schema = stored_schema(spark, landing_dir, schema_location, hints)
    stream_records(spark, landing_dir, schema, output_dir, checkpoint, max_files)
    return schema
