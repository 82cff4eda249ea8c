"""How far the distribution of each feature has moved between two sets of rows.

The distance is the largest gap between the two cumulative shares, over all
values (the two-sample Kolmogorov-Smirnov statistic). It is exact: rows are
counted per value, values are cut into ranges of similar size, and running
counts inside a range start from the totals of the ranges below it. So no task
has to order all values of a feature. Where the cuts lie changes only the balance
of the work, not the result.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 200


def _cuts(df: DataFrame, features: list[str]) -> list[list[float]]:
    """Per feature, the bounds of ranges that hold similar numbers of rows."""
    shares = F.array(*[F.lit(i / RANGES) for i in range(1, RANGES)])
    row = df.agg(*[F.percentile_approx(F.when(~F.isnan(c), F.col(c)), shares, F.lit(10 * RANGES)).alias(c)
                   for c in features]).first()
    inf = float("inf")
    return [[-inf, *(sorted({v for v in row[c] or [] if abs(v) != inf}) or [0.0]), inf] for c in features]


def feature_drift(history: DataFrame, live: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: share of missing values on each side, and the distance between the sides.

    NULL and NaN are missing and take no part in the distance, which is NULL when
    a side has no values. The missing share of a side without rows is NULL.
    """
    both = (history.select(*[F.col(c).cast("double").alias(c) for c in features], F.lit(0).alias("_live"))
            .unionByName(live.select(*[F.col(c).cast("double").alias(c) for c in features], F.lit(1).alias("_live"))))
    ranged = Bucketizer(splitsArray=_cuts(both, features), inputCols=features,
                        outputCols=[f"{c}__range" for c in features], handleInvalid="keep").transform(both)
    values = ranged.select("_live", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.nanvl(F.col(c), F.lit(None).cast("double")).alias("value"),
                 F.col(f"{c}__range").alias("range")) for c in features])).alias("v")).select("_live", "v.*")
    is_live = F.col("_live") == 1
    counts = (values.withColumn("range", F.when(F.col("value").isNotNull(), F.col("range")))
              .groupBy("feature", "range", "value")
              .agg(F.count_if(~is_live).alias("h"), F.count_if(is_live).alias("l")))

    present = counts.where(F.col("value").isNotNull())
    below = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    ranges = (present.groupBy("feature", "range").agg(F.sum("h").alias("rh"), F.sum("l").alias("rl"))
              .select("feature", "range",
                      *[F.coalesce(F.sum(f"r{s}").over(below), F.lit(0)).alias(f"{s}_below") for s in "hl"],
                      *[F.sum(f"r{s}").over(whole).alias(f"{s}_all") for s in "hl"]))
    upto = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = present.select("feature", "range", *[F.sum(s).over(upto).alias(s) for s in "hl"])
    share = {s: F.try_divide(F.col(s) + F.col(f"{s}_below"), F.col(f"{s}_all")) for s in "hl"}
    distance = (running.join(ranges, ["feature", "range"]).groupBy("feature")
                .agg(F.max(F.abs(share["h"] - share["l"])).alias("distance")))
    missing = counts.groupBy("feature").agg(*[
        F.try_divide(F.sum(F.when(F.col("value").isNull(), F.col(s)).otherwise(0)), F.sum(s)).alias(name)
        for s, name in (("h", "history_missing"), ("l", "live_missing"))])
    return missing.join(distance, "feature", "left").select("feature", "history_missing", "live_missing", "distance")
