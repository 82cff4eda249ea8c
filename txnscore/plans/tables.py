"""Reading the input tables of a data folder, and per-run names.

Every job takes the folder holding the tables (one Parquet dataset per table,
``<folder>/<name>.parquet``) as an argument.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def run_database(label: str) -> str:
    """A database name unique to one run, so concurrent runs never collide."""
    return f"{label}_{uuid.uuid4().hex[:10]}"
