"""Profiles of columns that can be added up: one small sketch per day and column.

Quantile sketches and distinct-count sketches merge without loss of accuracy, so any
span of days is profiled from its days' summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantiles are within 0.5% of their rank, distinct counts within 2.5%, nearly always.
KLL_SIZE = 1000
HLL_BITS = 14
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def daily_summaries(rows: DataFrame, day: str, columns: list[str], without_quantiles: tuple[str, ...] = ()) -> DataFrame:
    """``day, column_name, filled, distinct_sketch, quantile_sketch`` for each day and column.

    NULL and NaN are no values. All columns are summarised in one pass over the rows.
    """
    summaries, columns_out = [], []
    for i, c in enumerate(columns):
        # Adding 0.0 makes -0.0 and 0.0 one value.
        value = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) + 0.0
        summaries += [F.count(value).alias(f"n{i}"), F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), HLL_BITS).alias(f"d{i}")]
        quantiles = F.lit(None).cast("binary")
        if c not in without_quantiles:
            summaries.append(F.kll_sketch_agg_double(value, KLL_SIZE).alias(f"q{i}"))
            quantiles = F.when(F.col(f"n{i}") > 0, F.col(f"q{i}"))
        columns_out.append(F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("filled"),
                                    F.col(f"d{i}").alias("distinct_sketch"), quantiles.alias("quantile_sketch")))
    return (rows.where(F.col(day).isNotNull()).groupBy(day).agg(*summaries)
            .select(F.col(day).alias("day"), F.explode(F.array(*columns_out)).alias("s")).select("day", "s.*"))


def profile_spans(summaries: DataFrame) -> DataFrame:
    """A profile of every column for every span between two days that have summaries.

    ``first_day, last_day, column_name, filled, distinct_values, p05, p50, p95``.
    """
    days = [r.day for r in summaries.select("day").distinct().orderBy("day").collect()]
    ends = F.array(*[F.lit(d) for d in days])
    spans = (summaries.select("*", F.explode(F.filter(ends, lambda d: d <= F.col("day"))).alias("first_day"))
             .select("*", F.explode(F.filter(ends, lambda d: d >= F.col("day"))).alias("last_day")))
    merged = spans.groupBy("first_day", "last_day", "column_name").agg(
        F.sum("filled").alias("filled"), F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).alias("distinct_values"),
        F.kll_merge_agg_double("quantile_sketch").alias("q"), F.count("quantile_sketch").alias("n"))
    return merged.select("first_day", "last_day", "column_name", "filled", "distinct_values", *[
        F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("q", F.lit(share))).alias(name) for name, share in QUANTILES.items()])
