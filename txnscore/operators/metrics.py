"""Classification metrics computed from confusion counts.

Rows are first reduced to counts per (side, label, prediction) with a partial
(map-side) aggregation, so only a handful of rows per task ever shuffle, then
precision, recall and F1 are derived from those counts:

* per class ``c``: ``P = TP / predicted``, ``R = TP / actual``,
  ``F1 = 2PR / (P + R)``, a zero denominator giving 0;
* weighted: ``sum_c actual_c * metric_c / n``, so weighted recall equals
  accuracy and weighted F1 is not the harmonic mean of the other two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLASSES = (0, 1)
SIDES = ("training", "testing")


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                     side: str | None = None, weight: str | None = None) -> DataFrame:
    """Counts per (side, label, prediction); every pair of the binary grid appears, 0 when absent.

    ``weight`` names a column holding how many input rows a row stands for
    (rows pre-aggregated upstream); without it each row counts once.
    """
    spark = scored.sparkSession
    keys = [side] if side else []
    n = F.sum(F.col(weight)) if weight else F.count(F.lit(1))
    counts = (scored
              .select(*(F.col(k) for k in keys),
                      F.col(label).cast("int").alias("label"),
                      F.col(prediction).cast("int").alias("prediction"),
                      *( [F.col(weight)] if weight else []))
              .groupBy(*keys, "label", "prediction")
              .agg(n.cast("bigint").alias("rows")))
    grid_rows = []
    for s in (SIDES if side else [None]):
        for lab in CLASSES:
            for pred in CLASSES:
                grid_rows.append((s, lab, pred) if side else (lab, pred))
    schema = ("side string, label int, prediction int" if side else "label int, prediction int")
    grid = spark.createDataFrame(grid_rows, schema)
    join_keys = (["side"] if side else []) + ["label", "prediction"]
    if side:
        counts = counts.withColumnRenamed(side, "side")
    return (grid.join(counts, join_keys, "left")
            .select(*join_keys, F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def per_class_metrics(counts: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per (side, class) from confusion counts."""
    has_side = "side" in counts.columns
    keys = ["side"] if has_side else []
    c = F.col("class")
    exploded = counts.withColumn("class", F.explode(F.array(*(F.lit(k) for k in CLASSES))))
    agg = exploded.groupBy(*keys, "class").agg(
        F.sum(F.when((F.col("label") == c) & (F.col("prediction") == c), F.col("rows")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("prediction") == c, F.col("rows")).otherwise(0)).alias("predicted"),
        F.sum(F.when(F.col("label") == c, F.col("rows")).otherwise(0)).alias("support"),
        F.sum("rows").alias("n"),
    )
    p = _ratio(F.col("tp"), F.col("predicted"))
    r = _ratio(F.col("tp"), F.col("support"))
    with_pr = agg.withColumn("precision", p).withColumn("recall", r)
    f1 = _ratio(2.0 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return with_pr.select(*keys, F.col("class").cast("int").alias("class"), "precision", "recall",
                          f1.alias("f1"), F.col("support").cast("bigint").alias("support"),
                          F.col("n").cast("bigint").alias("n"))


def weighted_metrics(per_class: DataFrame) -> DataFrame:
    """Support-weighted precision, recall and F1 (per side when present)."""
    keys = ["side"] if "side" in per_class.columns else []
    w = F.col("support").cast("double")

    def weighted(m: str) -> Column:
        return _ratio(F.sum(w * F.col(m)), F.first("n")).alias(m)

    return per_class.groupBy(*keys).agg(weighted("precision"), weighted("recall"), weighted("f1"))


def validation_report(weighted: DataFrame, decimals: int = 2) -> DataFrame:
    """Rows (metric, value) named ``{precision,recall,f1}_{side}``, rounded half-even."""
    long = weighted.unpivot(["side"], ["precision", "recall", "f1"], "name", "value")
    return long.select(F.concat_ws("_", "name", "side").alias("metric"),
                       F.bround("value", decimals).alias("value"))
