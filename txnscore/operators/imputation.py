"""Missing-value filling and categorical encoding.

Modes are computed exactly and in parallel: the feature columns are unpivoted
to (feature, value) pairs and counted with a partial aggregation, so frequent
values collapse map-side and distinct values spread over all tasks; the top
value per feature is then picked with ``max_by`` (highest count, then the
smallest value). NULL and NaN never count, and 0.0 and -0.0 are one value.
Only the resulting fill values (one per column) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING = "missing"


def _missing(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def column_modes(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: feature, mode (double) and rows holding it.

    Columns with no present value are absent from the result (see :func:`fill_values`).
    """
    long = df.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in columns]) \
             .unpivot([], columns, "feature", "value")
    present = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    norm = present.select("feature", F.when(F.col("value") == 0.0, F.lit(0.0))
                          .otherwise(F.col("value")).alias("value"))
    counts = norm.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows"))
    best = F.max_by(F.struct("value", "rows"), F.struct(F.col("rows"), -F.col("value")))
    return counts.groupBy("feature").agg(best.alias("m")) \
                 .select("feature", F.col("m.value").alias("mode"), F.col("m.rows").cast("bigint").alias("rows"))


def fill_values(df: DataFrame, columns: list[str]) -> dict[str, float]:
    """Mode of each column; an error names any column with no present value."""
    got = {r.feature: float(r.mode) for r in column_modes(df, columns).collect()}
    missing = [c for c in columns if c not in got]
    if missing:
        raise ValueError(f"no present value to take a mode from in column(s): {', '.join(missing)}")
    return got


def fill_column(df: DataFrame, c: str, value) -> Column:
    dtype = df.schema[c].dataType
    col = F.col(f"`{c}`")
    return F.when(_missing(col, dtype), F.lit(value).cast(dtype)).otherwise(col).alias(c)


def apply_fill(df: DataFrame, fills: dict[str, float]) -> DataFrame:
    """Replace NULL and NaN by each column's fill value; other columns unchanged."""
    return df.select(*[fill_column(df, c, fills[c]) if c in fills else F.col(f"`{c}`")
                       for c in df.columns])


def impute_constant(df: DataFrame, columns: list[str], value: str = MISSING) -> DataFrame:
    """Fill NULL text with a constant; present values are kept exactly."""
    return df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit(value)).alias(c) if c in columns
                       else F.col(f"`{c}`") for c in df.columns])


def fit_categories(df: DataFrame, column: str) -> list[str]:
    """Distinct values of a (filled) column in binary string order.

    The list has one entry for each slot of an encoded row, so it fits wherever a row does.
    """
    distinct = df.select(F.col(column).alias("v")).distinct()
    return [r.v for r in distinct.orderBy(F.col("v").cast("binary")).collect()]


def one_hot(column: Column, categories: list[str]) -> Column:
    """Array of ``len(categories)`` doubles: 1.0 at the value's slot; all 0.0 when unseen."""
    if not categories:
        return F.array().cast("array<double>")
    slots = F.array(*[F.lit(v) for v in categories])
    pos = F.coalesce(F.array_position(slots, column), F.lit(0))
    return F.transform(F.sequence(F.lit(1), F.lit(len(categories))),
                       lambda i: F.when(i == pos, F.lit(1.0)).otherwise(F.lit(0.0)))
