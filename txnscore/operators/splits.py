"""Row splits: history/live by id cut, and the seeded holdout split.

The holdout split hashes the key instead of drawing random numbers, so a key
lands on the same side whatever the partitioning, row order or rerun, all
copies of a key share a side, and no shuffle is needed: a row is a test row
when the first 8 hex digits of ``md5('<seed>:<key>')``, read as an unsigned
number, mod 100 are below the test share in percent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.schema import DEFAULT_CUT, KEY, SPLIT_SEED, TEST_SHARE_PERCENT

HISTORY = "history"
LIVE = "live"


def half_of(key: Column, cut: int = DEFAULT_CUT) -> Column:
    return F.when(key < F.lit(cut), F.lit(HISTORY)).otherwise(F.lit(LIVE))


def split_history_live(df: DataFrame, cut: int = DEFAULT_CUT, key: str = KEY) -> tuple[DataFrame, DataFrame]:
    """Rows with ``key < cut`` (history) and ``key >= cut`` (live); filters push into the scan."""
    return df.where(F.col(key) < cut), df.where(F.col(key) >= cut)


def label_halves(df: DataFrame, cut: int = DEFAULT_CUT, key: str = KEY) -> DataFrame:
    return df.select(F.col(key), half_of(F.col(key), cut).alias("half"))


def is_test(key: Column, seed: int = SPLIT_SEED, test_percent: int = TEST_SHARE_PERCENT) -> Column:
    """Deterministic, key-only test-side flag."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100
    return bucket < F.lit(test_percent)


def side_of(key: Column, seed: int = SPLIT_SEED, test_percent: int = TEST_SHARE_PERCENT) -> Column:
    return F.when(is_test(key, seed, test_percent), F.lit("testing")).otherwise(F.lit("training"))


def train_test_split(df: DataFrame, key: str = KEY, seed: int = SPLIT_SEED,
                     test_percent: int = TEST_SHARE_PERCENT) -> tuple[DataFrame, DataFrame]:
    flag = is_test(F.col(key), seed, test_percent)
    return df.where(~flag), df.where(flag)
