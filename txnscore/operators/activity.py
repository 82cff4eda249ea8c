"""How busy a merchant was in the stretch of time before each transaction.

Transactions are first summed per merchant and instant, so a busy merchant
shrinks to one row per instant before anything is ordered. The instants are then
cut into slots as long as the look-back; each one also appears in the slot after
its own, which therefore holds all that its transactions can look back on. No
window spans more than two slots of one merchant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscore.schema import KEY, MERCHANT_KEY

LOOK_BACK_SECONDS = 3600


def merchant_activity(txns: DataFrame, seconds: int = LOOK_BACK_SECONDS) -> DataFrame:
    """Per transaction: number and amount of its merchant's transactions in the ``seconds`` before it.

    Transactions at the same instant do not count for each other. A missing
    amount adds nothing. Without a merchant or a time both values are NULL.
    """
    amount = F.coalesce(F.expr("try_cast(Amount AS DECIMAL(28, 6))"), F.lit(0))
    instants = (txns.where(F.col(MERCHANT_KEY).isNotNull() & F.col("Time").isNotNull() & ~F.isnan("Time"))
                .groupBy(MERCHANT_KEY, "Time").agg(F.count(F.lit(1)).alias("_n"), F.sum(amount).alias("_amount")))
    slot = F.floor(F.col("Time") / seconds)
    back = Window.partitionBy(MERCHANT_KEY, "_slot").orderBy("Time").rangeBetween(-seconds, Window.currentRow)
    before = (instants.withColumn("_slot", F.explode(F.array(slot, slot + 1)))
              .select(MERCHANT_KEY, "Time", "_slot",
                      (F.sum("_n").over(back) - F.col("_n")).alias("merchant_txns_1h"),
                      F.round(F.sum("_amount").over(back) - F.col("_amount"), 2).cast("double")
                       .alias("merchant_amount_1h"))
              .where(F.col("_slot") == slot).drop("_slot"))
    return (txns.select(KEY, MERCHANT_KEY, "Time").join(before, [MERCHANT_KEY, "Time"], "left")
            .select(KEY, "merchant_txns_1h", "merchant_amount_1h"))
