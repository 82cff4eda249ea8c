"""Column names and types of the card-payment data model."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "transaction_id"
LABEL = "fraud"
RAW_LABEL = "Class"
MERCHANT_KEY = "merchant_id"

# The anonymised feature columns of a card payment, in table order.
FEATURE_COLUMNS: list[str] = ["Time"] + [f"V{i}" for i in range(1, 29)] + ["Amount"]

# Feature columns as stored in the keyed feature table (the merchant rides along).
TABLE_FEATURES: list[str] = FEATURE_COLUMNS + [MERCHANT_KEY]

# Row-number cut between the backfilled history half and the streamed live half.
DEFAULT_CUT = 142403

# Seed and test share of the holdout split.
SPLIT_SEED = 123
TEST_SHARE_PERCENT = 25

DEFAULT_MODEL_NAME = "fraud_detector"


def feature_fields() -> list[T.StructField]:
    return [T.StructField(c, T.DoubleType()) for c in FEATURE_COLUMNS]


def raw_schema() -> T.StructType:
    """Schema of the raw card export: features, label and merchant."""
    return T.StructType(
        feature_fields()
        + [T.StructField(RAW_LABEL, T.IntegerType()), T.StructField(MERCHANT_KEY, T.LongType())]
    )


def feature_table_schema() -> T.StructType:
    """Schema of the keyed feature table."""
    return T.StructType(
        [T.StructField(KEY, T.LongType())]
        + feature_fields()
        + [T.StructField(MERCHANT_KEY, T.LongType())]
    )


def landing_schema() -> T.StructType:
    """Fixed schema of a landing record: raw columns plus the key."""
    return T.StructType(
        feature_fields()
        + [
            T.StructField(RAW_LABEL, T.IntegerType()),
            T.StructField(KEY, T.LongType()),
            T.StructField(MERCHANT_KEY, T.LongType()),
        ]
    )
