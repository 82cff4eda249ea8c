"""Running "last value per key" that stays parallel under key skew.

A window partitioned by key sends every row of a key to one task, so a key
holding a third of the rows would be processed by a single task. Here the
rows of a key are cut into chunks by time, one for each hour, and each chunk
carries the running value from the chunks before it:

1. within (key, chunk), take the running last non-NULL value (window);
2. per (key, chunk), keep the chunk's final value (a partial aggregation);
3. per key, carry the last final value of earlier chunks (a window over one
   row per chunk);
4. rows with no value inside their chunk take the carry (equi-join on
   (key, chunk), one carry row per pair, so no pairs multiply).

The chunk depends on nothing but the row, so both branches always agree on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK = "_chunk"
CHUNK_SECONDS = 3600
CHUNK_VALUES = 4096


def _sortable(df: DataFrame, c: str, descending: bool) -> Column:
    """A numeric expression that increases along the requested order."""
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        e = F.unix_micros(F.col(c).cast("timestamp"))
    elif isinstance(dtype, T.DateType):
        e = F.unix_date(F.col(c))
    else:
        e = F.col(c)
    return -e if descending else e


def _chunk(df: DataFrame, c: str) -> Column:
    """The hour of a timestamp; for other types, a stretch of values. NULLs come first."""
    width = CHUNK_SECONDS * 1_000_000 if isinstance(
        df.schema[c].dataType, (T.TimestampType, T.TimestampNTZType)) else CHUNK_VALUES
    return F.coalesce(F.floor(_sortable(df, c, False) / width).cast("bigint"), F.lit(-(1 << 62)))


def running_last(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                 descending: bool = False, inclusive: bool = True) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` among rows of the same key up to this row.

    Rows are ordered by ``order`` (ascending, or descending when asked);
    ``inclusive`` counts the row itself. Ties in ``order`` must not hold two
    different non-NULL values for one key.
    """
    ords = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    ranked = df.withColumn(CHUNK, _chunk(df, order[0]))
    frame_end = Window.currentRow if inclusive else -1
    w = (Window.partitionBy(*keys, CHUNK).orderBy(*ords)
         .rowsBetween(Window.unboundedPreceding, frame_end))
    inner = ranked.withColumn("_in", F.last(F.col(value), ignorenulls=True).over(w))

    sort_key = F.struct(*[_sortable(df, c, descending) for c in order])
    finals = (ranked.groupBy(*keys, CHUNK)
              .agg(F.max_by(F.col(value), F.when(F.col(value).isNotNull(), sort_key)).alias("_fin")))
    before = (Window.partitionBy(*keys).orderBy(F.col(CHUNK).desc() if descending else F.col(CHUNK).asc())
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = finals.select(*keys, CHUNK,
                          F.last("_fin", ignorenulls=True).over(before).alias("_carry"))
    joined = inner.join(carry, [*keys, CHUNK], "left")
    return joined.withColumn(out, F.coalesce(F.col("_in"), F.col("_carry"))) \
                 .drop("_in", "_carry", CHUNK)
