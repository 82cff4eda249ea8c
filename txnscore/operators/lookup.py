"""Feature lookups and training sets.

A lookup is a left join by key against a feature table: every input row is
kept and a key with no features gets NULLs. Only the requested feature
columns (plus the key) are read, so the Parquet scan is pruned to them. No
join strategy is forced: the feature table grows with the data, and adaptive
execution picks broadcast only when a side is measured small, and splits
skewed keys of the input side.

A training set remembers its lookups (as JSON) so that a model trained on it
can later score rows that carry nothing but keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.operators.featurestore import FeatureLookup, lookups_to_json
from txnscore.operators.history import asof_lookup


def lookup_frame(df: DataFrame, lookup: FeatureLookup, table: DataFrame,
                 found_col: str | None = None) -> DataFrame:
    """Attach one lookup's features to ``df``."""
    keys = lookup.keys
    names = lookup.feature_names or [c for c in table.columns if c not in keys]
    clash = [n for n in names if n in df.columns]
    if clash:
        raise ValueError(f"lookup on {lookup.table_name} would overwrite columns {clash}")
    if lookup.timestamp_lookup_key:
        out = asof_lookup(df, table, lookup.timestamp_lookup_key, key=keys[0], features=names,
                          matched_ts_as="_matched_ts")
        if found_col:
            out = out.withColumn(found_col, F.col("_matched_ts").isNotNull())
        return out.drop("_matched_ts")
    right = table.select(*keys, *names)
    if found_col:
        right = right.withColumn(found_col, F.lit(True))
    out = df.join(right, keys, "left")
    ordered = [F.col(f"`{c}`") for c in df.columns] + [F.col(f"`{n}`") for n in names]
    if found_col:
        ordered.append(F.coalesce(F.col(found_col), F.lit(False)).alias(found_col))
    return out.select(*ordered)


def apply_lookups(df: DataFrame, lookups: list[FeatureLookup],
                  reader: Callable[[FeatureLookup], DataFrame]) -> DataFrame:
    """Apply lookups in order; a later lookup may key on a column an earlier one added."""
    out = df
    for lk in lookups:
        out = lookup_frame(out, lk, reader(lk))
    return out


@dataclass
class TrainingSet:
    """Label rows joined to their lookups, with the lookups kept for scoring."""
    frame: DataFrame
    lookups: list[FeatureLookup]
    label: str
    exclude_columns: list[str]

    def load_df(self) -> DataFrame:
        return self.frame

    def feature_names(self) -> list[str]:
        return [c for c in self.frame.columns if c != self.label]

    def lookups_json(self) -> str:
        return lookups_to_json(self.lookups)


def create_training_set(df: DataFrame, lookups: list[FeatureLookup], label: str,
                        exclude_columns: list[str],
                        reader: Callable[[FeatureLookup], DataFrame]) -> TrainingSet:
    joined = apply_lookups(df, lookups, reader)
    drop = {c.lower() for c in exclude_columns}
    kept = [c for c in joined.columns if c.lower() not in drop and c != label]
    frame = joined.select(*[F.col(f"`{c}`") for c in kept], F.col(label))
    return TrainingSet(frame, list(lookups), label, list(exclude_columns))
