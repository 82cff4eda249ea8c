"""Batches of texts of similar length, with as little padding as possible.

Texts are padded to the upper length of their bucket. Dynamic programming over
the histogram of all lengths finds the bucket limits with the least padding in
total. Inside a bucket, texts form batches that fill a budget of tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 24
TOKENS_PER_BATCH = 1 << 18
# Lengths are padded to a multiple of this in any case; it also bounds the histogram,
# which has at most (longest text / LENGTH_STEP) rows.
LENGTH_STEP = 64
ROWS_PER_PART = 1 << 14


def best_limits(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """Upper limits of at most ``buckets`` buckets that minimise total padded length.

    ``lengths`` must increase. ``cost[i]`` is the least padded length of the
    first ``i`` lengths; closing a bucket at length ``L`` after the first ``p``
    costs ``L * (texts up to there - texts in the first p)``, a line in ``L``
    for each ``p``. Lengths only grow, so the lowest line moves on one way.
    """
    n = len(lengths)
    before = [0]
    for c in counts:
        before.append(before[-1] + c)
    cost = [0.0] + [float("inf")] * n
    choices = []
    for _ in range(min(buckets, n)):
        new, chosen = [0.0] + [float("inf")] * n, [0] * (n + 1)
        lines: list[int] = []
        at = 0
        for i in range(1, n + 1):
            p = i - 1
            if cost[p] < float("inf"):
                while len(lines) - at >= 2:
                    a, b = lines[-2], lines[-1]
                    # The last line is never lowest if the new one passes the line before it first.
                    if ((cost[b] - cost[a]) * (before[p] - before[b])
                            < (cost[p] - cost[b]) * (before[b] - before[a])):
                        break
                    lines.pop()
                lines.append(p)
            value = lambda q, i=i: cost[q] + lengths[i - 1] * (before[i] - before[q])
            while len(lines) - at >= 2 and value(lines[at + 1]) <= value(lines[at]):
                at += 1
            new[i], chosen[i] = value(lines[at]), lines[at]
        cost = new
        choices.append(chosen)
    limits, i = [], n
    for chosen in reversed(choices):
        if i:
            limits.append(lengths[i - 1])
            i = chosen[i]
    return limits[::-1]


def pack(lengths: DataFrame, id_col: str, length_col: str, buckets: int = BUCKETS,
         tokens_per_batch: int = TOKENS_PER_BATCH, step: int = LENGTH_STEP) -> DataFrame:
    """``id, length, padded_length, batch`` of every row.

    Rows with equal ``padded_length`` and ``batch`` are padded and trained on
    together: at most ``tokens_per_batch`` tokens, or one longer text. All
    batches of a bucket but the last are full. A NULL length counts as 0.
    """
    step_length = (F.greatest(F.ceil(F.col("length") / step), F.lit(1)) * step).cast("bigint")
    rows = (lengths.select(F.col(id_col).alias("id"), F.coalesce(F.col(length_col), F.lit(0)).cast("bigint").alias("length"))
            .withColumn("step_length", step_length))
    histogram = sorted(tuple(r) for r in rows.groupBy("step_length").count().collect())
    limits = best_limits([x for x, _ in histogram], [c for _, c in histogram], buckets)
    total = sum(c for _, c in histogram)
    bucket: Column = F.lit(None).cast("bigint")
    for limit in reversed(limits):
        bucket = F.when(F.col("step_length") <= limit, F.lit(limit).cast("bigint")).otherwise(bucket)
    # A bucket may hold most rows: number them in parts, then add what the parts before hold.
    parts = F.lit(max(1, -(-total // ROWS_PER_PART)))
    placed = rows.select("id", "length", bucket.alias("padded_length"),
                         F.pmod(F.xxhash64("id", "length"), parts).alias("part"))
    sizes = placed.groupBy("padded_length", "part").count()
    earlier = Window.partitionBy("padded_length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("padded_length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("padded_length", "part").orderBy("id", "length")) - 1
    per_batch = F.greatest(F.floor(F.lit(tokens_per_batch) / F.col("padded_length")), F.lit(1))
    return (placed.withColumn("place", place).join(offsets, ["padded_length", "part"])
            .select("id", "length", "padded_length",
                    F.floor((F.col("place") + F.col("offset")) / per_batch).alias("batch")))
