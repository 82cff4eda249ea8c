"""Time-versioned features: version resolution, point-in-time lookup, type-2 history.

A change feed holds one row per version of a key's features, stamped with the
version's own time (the sequence, ``updated_at``) and its arrival
(``ingested_at``). For one (key, updated_at) only the row that arrived last
counts, and exact repeats count once, so results never depend on arrival
order. All per-key ordering goes through :func:`running_last`, which splits
hot keys across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.operators.windows import running_last
from txnscore.schema import KEY, TABLE_FEATURES

UPDATED_AT = "updated_at"
INGESTED_AT = "ingested_at"


def latest_versions(changes: DataFrame, key: str = KEY, ts: str = UPDATED_AT,
                    arrival: str = INGESTED_AT) -> DataFrame:
    """One row per (key, ts): the one with the greatest arrival time.

    A partial aggregation, so repeated or hot keys are reduced map-side.
    Columns keep the input's order.
    """
    cols = changes.columns
    tiebreak = F.xxhash64(*[F.col(f"`{c}`") for c in cols])
    best = F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), F.struct(F.col(arrival), tiebreak))
    return changes.groupBy(key, ts).agg(best.alias("_r")).select("_r.*")


def asof_lookup(left: DataFrame, versions: DataFrame, left_ts: str, key: str = KEY,
                right_ts: str = UPDATED_AT, features: list[str] | None = None,
                matched_ts_as: str = UPDATED_AT) -> DataFrame:
    """For each left row, the latest version of its key at or before ``left_ts``.

    Every left row is kept once; a row with no qualifying version gets NULLs.
    ``versions`` must hold one row per (key, right_ts) (see :func:`latest_versions`).
    Output: the left columns, ``matched_ts_as`` and the features.
    """
    features = list(features or [c for c in versions.columns if c not in (key, right_ts, INGESTED_AT)])
    payload = F.struct(F.col(right_ts).alias("_ts"), *[F.col(f"`{c}`") for c in features])
    rights = versions.select(F.col(key).alias("_k"), F.col(right_ts).cast("timestamp").alias("_t"),
                             F.lit(0).alias("_side"), payload.alias("_v"))
    lefts = left.select(F.col(key).alias("_k"), F.col(left_ts).cast("timestamp").alias("_t"),
                        F.lit(1).alias("_side"),
                        F.struct(*[F.col(f"`{c}`") for c in left.columns]).alias("_l"))
    both = lefts.unionByName(rights, allowMissingColumns=True)
    matched = running_last(both, ["_k"], ["_t", "_side"], "_v", "_m")
    return (matched.where(F.col("_side") == 1)
            .select("_l.*", F.col("_m._ts").alias(matched_ts_as),
                    *[F.col("_m").getField(c).alias(c) for c in features]))


def scd2_history(changes: DataFrame, key: str = KEY, ts: str = UPDATED_AT,
                 arrival: str = INGESTED_AT, features: list[str] | None = None) -> DataFrame:
    """Type-2 history: one row per version with ``[valid_from, valid_to)``.

    ``valid_to`` is the next version's ``ts`` for the key (NULL for the newest),
    so a key's intervals never overlap, leave no gaps and exactly one is open.
    """
    features = list(features or [c for c in changes.columns if c not in (key, ts, arrival)])
    versions = latest_versions(changes, key, ts, arrival)
    nexts = running_last(versions.withColumn("_next", F.col(ts)), [key], [ts], "_next", "valid_to",
                         descending=True, inclusive=False)
    return nexts.select(F.col(key), F.col(ts).alias("valid_from"), F.col("valid_to"),
                        *[F.col(f"`{c}`") for c in features])


def scd2_current(history: DataFrame) -> DataFrame:
    """The open version of every key of a type-2 history."""
    return history.where(F.col("valid_to").isNull()).drop("valid_to")


def history_columns() -> list[str]:
    return [KEY, UPDATED_AT, INGESTED_AT] + list(TABLE_FEATURES)
