"""What scores are worth: alert thresholds, fraud probabilities, losses and case files.

Inputs are scored transactions. Rows are counted down to one per distinct
score or merchant before anything is ordered or joined, so no step depends on how
many transactions share a score or a merchant.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscore.models.scoring import PREDICTION
from txnscore.schema import KEY, LABEL, MERCHANT_KEY

MISSING = "missing"


def amount_or_zero() -> Column:
    """``Amount`` with NULL and NaN as 0."""
    return F.coalesce(F.nanvl("Amount", F.lit(0.0)), F.lit(0.0))


def running_totals(rows: DataFrame, order: Column, columns: list[str]) -> DataFrame:
    """``rows`` with each of ``columns`` summed over all rows up to the own one in ``order``.

    ``order`` must differ between rows. Rows are sorted across partitions; each partition
    sums its own and adds the totals of those before it, of which there is one row each.
    """
    ranged = rows.repartitionByRange(order).select("*", F.spark_partition_id().alias("_part")).checkpoint()
    inside = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (ranged.groupBy("_part").agg(*[F.sum(c).alias(c) for c in columns])
              .select("_part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in columns]))
    return (ranged.withColumns({c: F.sum(c).over(inside) for c in columns}).join(totals, "_part")
            .withColumns({c: F.col(c) + F.col(f"_{c}") for c in columns}).drop("_part", *[f"_{c}" for c in columns]))


def threshold_costs(scored: DataFrame, missed_cost: int = 100, alarm_cost: int = 5) -> DataFrame:
    """What alerts from each score on would catch and cost, given ``score`` and ``fraud`` of known transactions.

    One row per distinct score as ``threshold``, and one with NULL that flags nothing. ``best`` marks
    the lowest cost, or of equal ones the threshold that flags least. A transaction without a score is never flagged.
    """
    counts = scored.groupBy("score").agg(F.count(F.lit(1)).alias("flagged"), F.count_if(F.col(LABEL) == 1).alias("caught"))
    frauds = counts.agg(F.coalesce(F.sum("caught"), F.lit(0))).first()[0]
    nothing = scored.sparkSession.range(1).select(F.lit(None).cast("double").alias("score"), F.lit(0).cast("bigint").alias("flagged"),
                                                  F.lit(0).cast("bigint").alias("caught"))
    steps = running_totals(counts.where("score IS NOT NULL"), F.desc("score"), ["flagged", "caught"]).unionByName(nothing)
    ratio = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    cost = (frauds - F.col("caught")) * missed_cost + (F.col("flagged") - F.col("caught")) * alarm_cost
    priced = steps.select(F.col("score").alias("threshold"), "flagged", "caught", ratio(F.col("caught"), F.col("flagged")).alias("precision"),
                          ratio(F.col("caught"), F.lit(frauds)).alias("recall"), cost.cast("bigint").alias("cost")).checkpoint()
    best = priced.agg(F.min(F.struct("cost", "flagged"))).first()[0]
    return priced.withColumn("best", (F.col("cost") == best.cost) & (F.col("flagged") == best.flagged))


def fraud_probabilities(known: DataFrame, scored: DataFrame) -> DataFrame:
    """``scored`` with the ``probability`` that its ``score`` means fraud.

    Learned from ``score`` and ``fraud`` of the known transactions: the function that never falls and comes closest to
    the outcomes in squares. Between known scores it is a straight line, beyond them constant. NULL without known rows or a score.
    """
    points = (known.where("score IS NOT NULL").groupBy("score")
              .agg(F.avg(F.col(LABEL).cast("double")).alias("share"), F.count(F.lit(1)).cast("double").alias("rows")).checkpoint())
    if points.isEmpty():
        return scored.withColumn("probability", F.lit(None).cast("double"))
    model = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="rows", predictionCol="probability").fit(points)
    # Equal scores are looked up once; a missing score has no probability.
    found = model.transform(scored.where("score IS NOT NULL").select("score").distinct())
    return scored.join(found, "score", "left")


def case_files(queue: DataFrame, listed: int = 10) -> DataFrame:
    """One row per merchant with open transactions: how many, what is flagged, and which to check first.

    ``queue`` holds ``transaction_id, merchant_id, score, prediction, Amount``. The ``listed`` most suspicious come by score, then amount (missing
    ones last), then key. Every task first keeps only so many of a merchant, so a busy merchant's rows never meet.
    """
    rows = queue.where(F.col(MERCHANT_KEY).isNotNull())
    flagged = F.col(PREDICTION) == 1.0
    totals = rows.groupBy(MERCHANT_KEY).agg(
        F.count(F.lit(1)).alias("open_transactions"), F.count_if(flagged).alias("flagged"),
        F.round(F.sum(F.when(flagged, amount_or_zero()).otherwise(0.0)), 2).alias("flagged_amount"))
    amount = F.nanvl("Amount", F.lit(None).cast("double"))
    order = Window.partitionBy(MERCHANT_KEY).orderBy(F.desc_nulls_last("score"), amount.desc_nulls_last(), KEY)
    first = (rows.select(MERCHANT_KEY, KEY, "score", "Amount").withColumn("place", F.row_number().over(order))
             .where(F.col("place") <= listed).groupBy(MERCHANT_KEY)
             .agg(F.sort_array(F.collect_list(F.struct("place", KEY)))[KEY].alias("check_first")))
    return totals.join(first, MERCHANT_KEY)


def loss_cube(outcomes: DataFrame, merchants: DataFrame, attributes: list[str]) -> DataFrame:
    """Transactions, frauds and their amounts by merchant attributes, with all subtotals.

    ``outcomes`` holds ``fraud, Amount, merchant_id`` per transaction. Attributes lose surrounding spaces and case; one that is
    NULL, blank or unknown is 'missing', so that a NULL in the result always stands for a subtotal.
    """
    fraud = F.col(LABEL) == 1
    per_merchant = outcomes.groupBy(MERCHANT_KEY).agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(fraud).alias("frauds"), F.sum(amount_or_zero()).alias("amount"),
        F.sum(F.when(fraud, amount_or_zero()).otherwise(0.0)).alias("fraud_amount"))
    named = per_merchant.join(merchants.select(MERCHANT_KEY, *attributes), MERCHANT_KEY, "left")
    plain = {a: F.lower(F.trim(a)) for a in attributes}
    return (named.withColumns({a: F.when(c != "", c).otherwise(MISSING) for a, c in plain.items()}).cube(*attributes)
            .agg(F.sum("transactions").alias("transactions"), F.sum("frauds").alias("frauds"),
                 F.round(F.sum("amount"), 2).alias("amount"), F.round(F.sum("fraud_amount"), 2).alias("fraud_amount")))
