"""Streams whose results depend on when things happened: activity windows, late outcomes, fraud incidents.

All of them keep state between micro-batches, survive a restart from their
checkpoint, and give the same rows however their input is cut into batches.
Event times come from ``Time``, seconds since :data:`EPOCH`.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from txnscore.functions.trees import TreeEnsemble
from txnscore.models.scoring import PREDICTION
from txnscore.schema import KEY, LABEL, MERCHANT_KEY
from txnscore.sources import records
from txnscore.streaming.core import foreach_batch, read_batches, run_available, write_batch_once
from txnscore.streaming.landing import landing_stream

EPOCH = "2026-03-02 00:00:00"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"


def event_time(seconds: str = "Time"):
    """The moment that lies ``seconds`` after :data:`EPOCH`, to the microsecond."""
    start = F.unix_micros(F.to_timestamp(F.lit(f"{EPOCH}Z"), "yyyy-MM-dd HH:mm:ssX"))
    return F.timestamp_micros(start + F.round(F.col(seconds) * 1_000_000).cast("bigint"))


# ------------------------------------------------------------------ activity windows
ACTIVITY_RECORD = T.StructType([
    T.StructField(KEY, T.LongType()), T.StructField(MERCHANT_KEY, T.LongType()),
    T.StructField("Time", T.DoubleType()), T.StructField("Amount", T.DoubleType())])
ACTIVITY_SCHEMA = f"{MERCHANT_KEY} bigint, window_start timestamp, transactions bigint, amount double, batch_id bigint"


def stream_merchant_activity(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint: str,
                             max_files: int | None = None, lateness: str = "6 hours") -> DataFrame:
    """Transactions and amount per merchant in one-hour windows that start every half hour.

    Records are landing lines with an integer key, a merchant and a time; a line delivered
    again counts once. A record may arrive up to ``lateness`` after the newest one of the batches before; later
    ones are left out, and so state is dropped once no record in time can reach it.
    Every batch writes the windows it changed, and the result has each window's last state.
    """
    lines = landing_stream(spark, landing_dir, max_files)
    found = (records.parse_records(lines, ACTIVITY_RECORD, keep=["line"])
             .where(f"{KEY} IS NOT NULL AND {MERCHANT_KEY} IS NOT NULL AND Time IS NOT NULL AND NOT isnan(Time)")
             .select(MERCHANT_KEY, "Amount", event_time().alias("at"), F.unhex(F.sha2("line", 256)).alias("digest"))
             .withWatermark("at", lateness).dropDuplicates(["digest", "at"]))
    counted = (found.groupBy(MERCHANT_KEY, F.window("at", "1 hour", "30 minutes"))
               .agg(F.count(F.lit(1)).alias("transactions"), F.sum(F.coalesce("Amount", F.lit(0.0))).alias("amount"))
               .select(MERCHANT_KEY, F.col("window.start").alias("window_start"), "transactions", "amount"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, output_dir, batch_id)

    run_available(counted.writeStream.outputMode("update").foreachBatch(foreach_batch(write)), checkpoint)
    newest = F.max_by(F.struct("transactions", F.round("amount", 2).alias("amount")), "batch_id").alias("newest")
    return (read_batches(spark, output_dir, ACTIVITY_SCHEMA).groupBy(MERCHANT_KEY, "window_start").agg(newest)
            .select(MERCHANT_KEY, "window_start", "newest.transactions", "newest.amount"))


# -------------------------------------------------------------------- late outcomes
OUTCOME_SCHEMA = f"request_id bigint, {KEY} bigint, {PREDICTION} double, {LABEL} int, labeled_at timestamp, correct boolean"


def stream_outcomes(spark: SparkSession, requests: DataFrame, labels: DataFrame, features: DataFrame, model: TreeEnsemble,
                    output_dir: str, checkpoint: str, within: str = "72 hours", lateness: str = "0 seconds") -> DataFrame:
    """Join a stream of scoring requests with the stream of fraud outcomes that become known later.

    ``requests`` holds ``request_id, transaction_id, requested_at``, ``labels`` holds
    ``transaction_id, fraud, labeled_at``. A request is predicted from ``features`` and waits for a label of its
    transaction from its own time up to ``within`` later; repeated labels count once. It comes out
    with the outcome, or with NULLs once both streams are past that time. Neither side is kept longer.
    Rows may be ``lateness`` behind the newest of earlier batches. A row without ``transaction_id`` and
    ``request_id`` only tells that time has passed in its stream, which delivers requests that need not wait any longer.
    """
    names = [c for c in model.used_features() if c in features.columns]
    # Numbers instead of NULL keys: a filter on NULLs would run first and hide how late it is.
    predicted = (requests.join(features.select(KEY, *names), KEY, "left")
                 .select("request_id", KEY, F.coalesce(KEY, F.lit(-2).cast("bigint")).alias("requested_id"), "requested_at",
                         model.prediction().alias(PREDICTION))
                 .withWatermark("requested_at", lateness))
    known = (labels.select(F.coalesce(KEY, F.lit(-1).cast("bigint")).alias("labeled_id"), LABEL, "labeled_at")
             .withWatermark("labeled_at", lateness).dropDuplicates(["labeled_id", "labeled_at"]))
    joined = predicted.join(known, F.expr(
        f"requested_id = labeled_id AND labeled_at >= requested_at AND labeled_at <= requested_at + INTERVAL {within}"), "leftOuter")
    rows = joined.select(
        "request_id", KEY, PREDICTION, LABEL, "labeled_at", (F.col(PREDICTION) == F.col(LABEL)).alias("correct"))
    run_available(rows.writeStream.format("parquet").option("path", output_dir), checkpoint)
    return spark.read.schema(OUTCOME_SCHEMA).parquet(output_dir).where("request_id IS NOT NULL")


# ------------------------------------------------------------------- fraud incidents
INCIDENT_STATE = "first double, last double, flagged bigint, amount double"
INCIDENT_ROW = f"{MERCHANT_KEY} bigint, {INCIDENT_STATE}, alert boolean"


def merge_incidents(incidents: list[tuple], rows: list[tuple[float, float]], gap: float) -> list[tuple]:
    """Add ``(time, amount)`` rows to ``(first, last, flagged, amount)`` incidents.

    Those at most ``gap`` apart become one.
    """
    merged: list[tuple] = []
    for first, last, flagged, amount in sorted([*incidents, *((t, t, 1, a) for t, a in rows)]):
        if merged and first - merged[-1][1] <= gap:
            before = merged[-1]
            merged[-1] = (before[0], max(before[1], last), before[2] + flagged, before[3] + amount)
        else:
            merged.append((first, last, flagged, amount))
    return merged


class IncidentTracker(StatefulProcessor):
    """Keeps the incidents of each merchant and reports those that change.

    An incident that now belongs to an earlier one is reported with no rows left.
    """

    def __init__(self, gap_seconds: float, alert_from: int) -> None:
        self.gap, self.alert_from = gap_seconds, alert_from

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.incidents = handle.getListState("incidents", INCIDENT_STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        before = [tuple(r) for r in self.incidents.get()]
        after = merge_incidents(before, [(r["Time"], r["Amount"]) for r in rows], self.gap)
        self.incidents.put(after)
        kept = {first for first, *_ in after}
        for first, last, flagged, amount in [*set(after).difference(before), *((i[0], i[1], 0, 0.0) for i in before if i[0] not in kept)]:
            yield Row(**{MERCHANT_KEY: key[0]}, first=first, last=last, flagged=flagged, amount=amount, alert=flagged >= self.alert_from)

    def close(self) -> None:
        pass


@contextlib.contextmanager
def _rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Processors with state of their own need this store; the session's setting returns afterwards."""
    before = spark.conf.get(STORE_SETTING, None)
    spark.conf.set(STORE_SETTING, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STORE_SETTING) if before is None else spark.conf.set(STORE_SETTING, before)


def stream_incidents(spark: SparkSession, transactions: DataFrame, model: TreeEnsemble, output_dir: str, checkpoint: str,
                     gap_hours: float = 6, alert_from: int = 3) -> DataFrame:
    """Group each merchant's flagged transactions into incidents while they stream in.

    ``transactions`` carries the features. Rows equal in all columns count once; rows without merchant or time are left out.
    An incident goes on while the next flagged row comes at most ``gap_hours`` later, and is an alert from ``alert_from`` rows on.
    Rows may be late by any time: they extend an incident or join two. Only flagged rows leave a
    trace in the state. Every batch writes the incidents it changed, alerts included; the result has their last state.
    """
    # NaN is a value here but NULL is none, as in the text of a JSON object.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*transactions.columns)), 256))
    flagged = (transactions.where(f"{MERCHANT_KEY} IS NOT NULL AND Time IS NOT NULL AND NOT isnan(Time)")
               .where(model.prediction() == 1.0)
               .select(MERCHANT_KEY, "Time", F.coalesce(F.nanvl("Amount", F.lit(0.0)), F.lit(0.0)).alias("Amount"),
                       digest.alias("digest")).dropDuplicates(["digest"]).drop("digest"))
    changed = flagged.groupBy(MERCHANT_KEY).transformWithState(
        IncidentTracker(gap_hours * 3600, alert_from), INCIDENT_ROW, "Update", "None")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, output_dir, batch_id)

    with _rocksdb_state(spark):
        run_available(changed.writeStream.outputMode("update").foreachBatch(foreach_batch(write)), checkpoint)
    newest = (read_batches(spark, output_dir, f"{INCIDENT_ROW}, batch_id bigint").groupBy(MERCHANT_KEY, "first")
              .agg(F.max_by(F.struct("last", "flagged", "amount", "alert"), "batch_id").alias("i")))
    return newest.where("i.flagged > 0").select(MERCHANT_KEY, "first", "i.*").select(
        MERCHANT_KEY, event_time("first").alias("first_at"), event_time("last").alias("last_at"), "flagged",
        F.round("amount", 2).alias("amount"), "alert")
