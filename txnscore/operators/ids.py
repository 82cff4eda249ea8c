"""Dense row ids in input order, computed in parallel.

``monotonically_increasing_id`` leaves gaps of 2^33 between partitions and its
order follows Spark's split packing, not the files. Input order here is the
order of files by path, then of rows within a file. Every file block (split)
is read by one task front to back, so a row's position inside its block is
its monotonic id minus the block's smallest one. A per-block summary (one row
per block, bounded by input size / split size) gives each block its offset
from a running sum over blocks in (path, block start) order. The summary is
joined by whichever way its size calls for.
No step gathers rows into one task and nothing depends on partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_dense_id(scan: DataFrame, id_col: str = "transaction_id") -> DataFrame:
    """``scan`` (a file-based DataFrame, straight from ``spark.read``) with ids 0..n-1 first."""
    cols = scan.columns
    tagged = scan.select(
        "*",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    blocks = tagged.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_mid").alias("_first"))
    # Block count is bounded by input bytes / split size; the window over it is small.
    order = Window.orderBy("_path", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "_path", "_block", "_first",
        F.coalesce(F.sum("_rows").over(order), F.lit(0)).alias("_offset"))
    joined = tagged.join(offsets, ["_path", "_block"])
    return joined.select(
        (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint").alias(id_col),
        *(F.col(f"`{c}`") for c in cols))
