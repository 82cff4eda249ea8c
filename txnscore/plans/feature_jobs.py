"""Jobs over the feature tables: keyed tables, lookups, history and preparation.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. Jobs that
create tables do so in a database unique to the run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.operators import history, imputation, lookup, projections, splits
from txnscore.operators.featurestore import FeatureLookup, FeatureStore
from txnscore.operators.ids import with_dense_id
from txnscore.plans.tables import run_database, table
from txnscore.schema import DEFAULT_CUT, FEATURE_COLUMNS, KEY, LABEL, MERCHANT_KEY, TABLE_FEATURES

FEATURE_TABLE = "transaction_features"
HISTORY_TABLE = "transaction_feature_history"
FEATURE_DESCRIPTION = "credit card transactions features"

_FEATS = ", ".join(f'"{c}"' for c in TABLE_FEATURES)


def _cols(cols: list[str]):
    return [F.col(f"`{c}`") for c in cols]


# ------------------------------------------------------------------ basics
def global_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest transaction id (NULL for an empty table); partial then final max."""
    return table(spark, tables_dir, "txn_features").agg(F.max(KEY).alias("max_id"))


GLOBAL_MAX_SQL = "SELECT max(transaction_id) AS max_id FROM txn_features"


def split_history_live(spark: SparkSession, tables_dir: str, cut: int = DEFAULT_CUT) -> DataFrame:
    return splits.label_halves(table(spark, tables_dir, "txn_features"), cut)


SPLIT_HISTORY_LIVE_SQL = f"""SELECT transaction_id, CASE WHEN transaction_id < {DEFAULT_CUT}
  THEN 'history' ELSE 'live' END AS half FROM txn_features"""


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw export numbered 0..n-1 in file order."""
    return with_dense_id(table(spark, tables_dir, "card_txn_raw"))


def dense_row_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze(spark, tables_dir)


def label_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return projections.label_projection(bronze(spark, tables_dir))


def drop_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return projections.drop_label(table(spark, tables_dir, "txn_labels"), LABEL)


DROP_LABEL_SQL = "SELECT transaction_id, labeled_at FROM txn_labels"


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return projections.feature_positions(table(spark, tables_dir, "txn_features"), [KEY, LABEL])


SELECT_FEATURES_SQL = """SELECT CAST(column_index AS INTEGER) AS position, column_name AS feature FROM (
  SELECT row_number() OVER () AS column_index, column_name FROM (DESCRIBE txn_features)
  WHERE lower(column_name) NOT IN ('transaction_id', 'fraud'))"""


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout side of every distinct label key, from a hash of the key and seed 123."""
    keys = table(spark, tables_dir, "txn_labels").select(KEY).distinct()
    return keys.select(KEY, splits.is_test(F.col(KEY)).alias("is_test"))


TRAIN_TEST_SPLIT_SQL = """SELECT DISTINCT transaction_id,
  CAST(concat('0x', substr(md5(concat('123:', CAST(transaction_id AS VARCHAR))), 1, 8)) AS UBIGINT) % 100 < 25 AS is_test
FROM txn_labels"""

INGEST_CLOCK = dt.datetime(2026, 3, 5, 12, 0, 0, tzinfo=dt.timezone.utc)


def stamp_ingest_time(df: DataFrame, clock: dt.datetime | None = None, col: str = "ingested_at") -> DataFrame:
    """Stamp rows with the processing time; ``clock`` injects a fixed value.

    ``current_timestamp`` is fixed once per query (per micro-batch in a
    stream), so all rows of a batch share one value.
    """
    value = F.lit(clock).cast("timestamp") if clock is not None else F.current_timestamp()
    return df.withColumn(col, value)


def ingest_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    reqs = table(spark, tables_dir, "score_requests").select("request_id")
    return stamp_ingest_time(reqs, INGEST_CLOCK)


INGEST_TIMESTAMP_SQL = """SELECT request_id, TIMESTAMPTZ '2026-03-05 12:00:00+00' AS ingested_at FROM score_requests"""


# ----------------------------------------------------------- imputation/encoding
def column_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent present value of every feature column; an empty column is an error."""
    feats = table(spark, tables_dir, "txn_features")
    cols = [c for c in feats.columns if c != KEY]
    rows = imputation.column_modes(feats, cols).collect()
    missing = [c for c in cols if c not in {r.feature for r in rows}]
    if missing:
        raise ValueError(f"no present value to take a mode from in column(s): {', '.join(missing)}")
    return spark.createDataFrame(rows, "feature string, mode double, rows bigint")


def _modes_sql(source: str) -> str:
    return f"""WITH longv AS (
  UNPIVOT (SELECT {", ".join(f'CAST("{c}" AS DOUBLE) AS "{c}"' for c in TABLE_FEATURES)} FROM {source})
  ON {_FEATS} INTO NAME feature VALUE value
), c AS (
  SELECT feature, CASE WHEN value = 0 THEN 0.0 ELSE value END AS value, count(*) AS rows
  FROM longv WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL
)
SELECT feature, arg_max(value, (rows, -value)) AS mode, CAST(max(rows) AS BIGINT) AS rows FROM c GROUP BY feature"""


COLUMN_MODES_SQL = _modes_sql("txn_features")


def impute_most_frequent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill NULL/NaN features with modes fitted on the training side only."""
    feats = table(spark, tables_dir, "txn_features")
    cols = [c for c in feats.columns if c != KEY]
    train, _ = splits.train_test_split(feats)
    return imputation.apply_fill(feats, imputation.fill_values(train, cols))


IMPUTE_MOST_FREQUENT_SQL = f"""WITH tr AS (
  SELECT * FROM txn_features
  WHERE CAST(concat('0x', substr(md5(concat('123:', CAST(transaction_id AS VARCHAR))), 1, 8)) AS UBIGINT) % 100 >= 25
), m AS ({_modes_sql("tr")}),
w AS (SELECT {", ".join(f"max(CASE WHEN feature = '{c}' THEN mode END) AS \"{c}\"" for c in TABLE_FEATURES)} FROM m)
SELECT f.transaction_id, {", ".join(
    f'CASE WHEN f."{c}" IS NULL OR isnan(CAST(f."{c}" AS DOUBLE)) THEN CAST(w."{c}" AS {"BIGINT" if c == MERCHANT_KEY else "DOUBLE"}) ELSE f."{c}" END AS "{c}"'
    for c in TABLE_FEATURES)}
FROM txn_features f, w"""


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model input vector (as an array): listed columns in order, NULL/NaN kept as NaN."""
    feats = table(spark, tables_dir, "txn_features")
    cast = feats.select(KEY, *[F.col(c).cast("double").alias(c) for c in TABLE_FEATURES])
    assembler = VectorAssembler(inputCols=list(TABLE_FEATURES), outputCol="vec", handleInvalid="keep")
    return assembler.transform(cast).select(KEY, vector_to_array("vec").alias("features"))


ASSEMBLE_FEATURES_SQL = f"""SELECT transaction_id, [{", ".join(
    f'coalesce(CAST("{c}" AS DOUBLE), CAST(\'NaN\' AS DOUBLE))' for c in TABLE_FEATURES)}] AS features
FROM txn_features"""


def impute_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = table(spark, tables_dir, "merchant_profiles").select(MERCHANT_KEY, "card_present", "category")
    return imputation.impute_constant(m, ["card_present", "category"])


IMPUTE_CONSTANT_SQL = """SELECT merchant_id, coalesce(card_present, 'missing') AS card_present,
  coalesce(category, 'missing') AS category FROM merchant_profiles"""

ONE_HOT_FIT_BEFORE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot ``category`` fitted on merchants onboarded before 2025; unseen values are all zeros."""
    m = imputation.impute_constant(table(spark, tables_dir, "merchant_profiles"), ["category"])
    fit = m.where(F.col("onboarded_at") < F.lit(ONE_HOT_FIT_BEFORE).cast("timestamp"))
    cats = imputation.fit_categories(fit, "category")
    return m.select(MERCHANT_KEY, imputation.one_hot(F.col("category"), cats).alias("category_vec"))


ONE_HOT_ENCODE_SQL = """WITH m AS (SELECT merchant_id, coalesce(category, 'missing') AS category, onboarded_at FROM merchant_profiles),
cats AS (SELECT list(DISTINCT category ORDER BY encode(category)) AS c FROM m WHERE onboarded_at < TIMESTAMPTZ '2025-01-01 00:00:00+00')
SELECT merchant_id, list_transform(cats.c, lambda x: CASE WHEN x = m.category THEN 1.0 ELSE 0.0 END) AS category_vec FROM m, cats"""


def encode_mixed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mode-filled numbers, constant-filled binary and category, one-hot category."""
    feats = table(spark, tables_dir, "txn_features")
    merchants = table(spark, tables_dir, "merchant_profiles").select(MERCHANT_KEY, "card_present", "category")
    fills = imputation.fill_values(feats, list(FEATURE_COLUMNS))
    joined = feats.join(merchants, MERCHANT_KEY, "left")
    filled = imputation.impute_constant(imputation.apply_fill(joined, fills), ["card_present", "category"])
    cats = imputation.fit_categories(filled, "category")
    return filled.select(KEY, F.array(*_cols(FEATURE_COLUMNS)).alias("numeric"), "card_present",
                         imputation.one_hot(F.col("category"), cats).alias("category_vec"))


# ------------------------------------------------------------------ lookups
def feature_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with the features of its key (NULL when absent)."""
    reqs = table(spark, tables_dir, "score_requests").select("request_id", KEY)
    feats = table(spark, tables_dir, "txn_features")
    lk = FeatureLookup("txn_features", KEY, [c for c in feats.columns if c != KEY])
    return lookup.lookup_frame(reqs, lk, feats)


FEATURE_LOOKUP_SQL = f"""SELECT q.request_id, q.transaction_id, {", ".join(f'f."{c}"' for c in TABLE_FEATURES)}
FROM score_requests q LEFT JOIN txn_features f ON f.transaction_id = q.transaction_id"""


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = table(spark, tables_dir, "txn_labels")
    feats = table(spark, tables_dir, "txn_features")
    lk = FeatureLookup("txn_features", KEY, [c for c in feats.columns if c != KEY])
    ts = lookup.create_training_set(labels, [lk], LABEL, [KEY, "labeled_at"], lambda _: feats)
    return ts.load_df()


TRAINING_SET_SQL = f"""SELECT {", ".join(f'f."{c}"' for c in TABLE_FEATURES)}, l.fraud
FROM txn_labels l LEFT JOIN txn_features f ON f.transaction_id = l.transaction_id"""


def training_set_with_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two chained lookups: transaction features by key, then merchant attributes by merchant."""
    labels = table(spark, tables_dir, "txn_labels").select(KEY, LABEL)
    feats = table(spark, tables_dir, "txn_features")
    merchants = table(spark, tables_dir, "merchant_profiles")
    lks = [FeatureLookup("txn_features", KEY, [MERCHANT_KEY, "Amount"]),
           FeatureLookup("merchant_profiles", MERCHANT_KEY, ["category", "card_present", "country"])]
    readers = {"txn_features": feats, "merchant_profiles": merchants}
    ts = lookup.create_training_set(labels, lks, LABEL, [], lambda lk: readers[lk.table_name])
    return ts.load_df().select(KEY, LABEL, MERCHANT_KEY, "Amount", "category", "card_present", "country")


TRAINING_SET_WITH_MERCHANT_SQL = """SELECT l.transaction_id, l.fraud, f.merchant_id, f.Amount,
  m.category, m.card_present, m.country
FROM txn_labels l LEFT JOIN txn_features f ON f.transaction_id = l.transaction_id
LEFT JOIN merchant_profiles m ON m.merchant_id = f.merchant_id"""


# ------------------------------------------------------------- feature table
def feature_table_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the keyed table (a second create is reported, not failed), look it up, write, drop."""
    feats = table(spark, tables_dir, "txn_features")
    store = FeatureStore(spark, run_database("txnscore_fs"))
    store.create_table(FEATURE_TABLE, KEY, feats.schema, FEATURE_DESCRIPTION)
    if store.create_table(FEATURE_TABLE, KEY, feats.schema, FEATURE_DESCRIPTION):
        raise RuntimeError("second create should have found the table")
    spec = store.get_table(FEATURE_TABLE)
    rows = spec.columns_frame(spark).collect()
    store.write_table(FEATURE_TABLE, feats, mode="merge")
    store.drop_table(FEATURE_TABLE)
    if store.table_exists(FEATURE_TABLE):
        raise RuntimeError("dropped table is still visible")
    return spark.createDataFrame(rows, "position int, column string, type string, is_key boolean")


FEATURE_TABLE_CREATE_SQL = """SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name AS column,
  CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' ELSE lower(column_type) END AS type,
  column_name = 'transaction_id' AS is_key
FROM (DESCRIBE txn_features)"""


def latest_per_key(changes: DataFrame, columns: list[str]) -> DataFrame:
    """Each key's newest version (greatest updated_at, then ingested_at)."""
    best = F.max_by(F.struct(*_cols(columns)),
                    F.struct(F.col("updated_at"), F.col("ingested_at"),
                             F.xxhash64(*_cols(changes.columns))))
    return changes.groupBy(KEY).agg(best.alias("_r")).select("_r.*")


def feature_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each key's newest change into the feature table; matched rows replaced whole."""
    feats = table(spark, tables_dir, "txn_features")
    changes = table(spark, tables_dir, "txn_feature_changes")
    store = FeatureStore(spark, run_database("txnscore_fs"))
    store.create_table(FEATURE_TABLE, KEY, feats.schema, FEATURE_DESCRIPTION)
    store.write_table(FEATURE_TABLE, feats, mode="merge")
    source = latest_per_key(changes, feats.columns)
    store.write_table(FEATURE_TABLE, source, mode="merge")
    return store.read_table(FEATURE_TABLE)


FEATURE_UPSERT_SQL = f"""WITH s AS (
  SELECT transaction_id, {_FEATS} FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC, ingested_at DESC) AS rn
    FROM txn_feature_changes) WHERE rn = 1
)
SELECT * FROM s
UNION ALL
SELECT f.* FROM txn_features f WHERE f.transaction_id NOT IN (SELECT transaction_id FROM s)"""


def feature_table_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the table if absent and merge the backfilled features; the job runs twice."""
    feats = table(spark, tables_dir, "txn_features")
    store = FeatureStore(spark, run_database("txnscore_fs"))
    for _ in range(2):
        store.create_table(FEATURE_TABLE, KEY, feats.schema, FEATURE_DESCRIPTION)
        store.write_table(FEATURE_TABLE, feats, mode="merge")
    return store.read_table(FEATURE_TABLE)


FEATURE_TABLE_BACKFILL_SQL = "SELECT * FROM txn_features"


# ------------------------------------------------------------------ history
def feature_history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History table keyed by (transaction_id, updated_at); the latest arrival wins."""
    changes = table(spark, tables_dir, "txn_feature_changes").select(*history.history_columns())
    store = FeatureStore(spark, run_database("txnscore_fs"))
    store.create_table(HISTORY_TABLE, KEY, changes.schema, "feature versions by time",
                       timestamp_keys="updated_at", sequence_by="ingested_at")
    store.write_table(HISTORY_TABLE, changes, mode="merge")
    return store.read_table(HISTORY_TABLE)


FEATURE_HISTORY_UPSERT_SQL = f"""SELECT transaction_id, updated_at, ingested_at, {_FEATS} FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, updated_at ORDER BY ingested_at DESC) AS rn
  FROM txn_feature_changes) WHERE rn = 1"""

_VERSIONS_SQL = """v AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id, updated_at ORDER BY ingested_at DESC) AS rn
    FROM txn_feature_changes) WHERE rn = 1
)"""


def feature_lookup_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request with the latest feature version at or before its time."""
    reqs = table(spark, tables_dir, "score_requests")
    versions = history.latest_versions(table(spark, tables_dir, "txn_feature_changes"))
    return history.asof_lookup(reqs, versions, "requested_at", features=list(TABLE_FEATURES))


FEATURE_LOOKUP_ASOF_SQL = f"""WITH {_VERSIONS_SQL}
SELECT q.request_id, q.transaction_id, q.requested_at, v.updated_at, {", ".join(f'v."{c}"' for c in TABLE_FEATURES)}
FROM score_requests q ASOF LEFT JOIN v ON q.transaction_id = v.transaction_id AND q.requested_at >= v.updated_at"""


def apply_changes_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    changes = table(spark, tables_dir, "txn_feature_changes")
    return history.scd2_history(changes, features=list(TABLE_FEATURES))


APPLY_CHANGES_SCD2_SQL = f"""WITH {_VERSIONS_SQL}
SELECT transaction_id, updated_at AS valid_from,
  lead(updated_at) OVER (PARTITION BY transaction_id ORDER BY updated_at) AS valid_to, {_FEATS}
FROM v"""


def scd2_current_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.scd2_current(apply_changes_scd2(spark, tables_dir))


SCD2_CURRENT_ROWS_SQL = f"""WITH {_VERSIONS_SQL}
SELECT transaction_id, valid_from, {_FEATS} FROM (
  SELECT *, updated_at AS valid_from, row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) AS k FROM v
) WHERE k = 1"""


def point_in_time_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each label row with the feature version known when the label was recorded."""
    labels = table(spark, tables_dir, "txn_labels")
    versions = history.latest_versions(table(spark, tables_dir, "txn_feature_changes"))
    return history.asof_lookup(labels, versions, "labeled_at", features=list(TABLE_FEATURES)) \
        .select(KEY, "labeled_at", LABEL, "updated_at", *TABLE_FEATURES)


POINT_IN_TIME_TRAINING_SET_SQL = f"""WITH {_VERSIONS_SQL}
SELECT l.transaction_id, l.labeled_at, l.fraud, v.updated_at, {", ".join(f'v."{c}"' for c in TABLE_FEATURES)}
FROM txn_labels l ASOF LEFT JOIN v ON l.transaction_id = v.transaction_id AND l.labeled_at >= v.updated_at"""
