"""Jobs that score with stored model versions and measure them.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. The model
versions are the ``fraud_detector`` ensembles of ``model_nodes`` with their
``model_fill_values``; the version in Production is read from
``model_promotions``.

Metric jobs score every label row but first collapse repeated label rows to
(key, fraud, copies) with a partial aggregation, so a hot or replayed key
never lands whole in one task; counts are weighted back by ``copies``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.models import registry
from txnscore.models.scoring import (FOUND, PREDICTION, feature_args, load_production,
                                     load_version, register_batch_udf, register_sql_function,
                                     score_features, score_keys)
from txnscore.operators import history, metrics
from txnscore.operators.splits import side_of
from txnscore.plans import duck
from txnscore.plans.tables import table
from txnscore.schema import DEFAULT_MODEL_NAME, KEY, LABEL, TABLE_FEATURES

MODEL = DEFAULT_MODEL_NAME
METRICS_VERSION = 2
PREDICT_VERSION = 3


def _model(spark: SparkSession, tables_dir: str, version: int):
    return load_version(table(spark, tables_dir, "model_nodes"),
                        table(spark, tables_dir, "model_fill_values"), MODEL, version)


def _production_model(spark: SparkSession, tables_dir: str):
    return load_production(table(spark, tables_dir, "model_nodes"),
                           table(spark, tables_dir, "model_fill_values"),
                           table(spark, tables_dir, "model_promotions"), MODEL)


# ---------------------------------------------------------------- predictions
def predict(spark: SparkSession, tables_dir: str, version: int = PREDICT_VERSION) -> DataFrame:
    """Hard 0/1 prediction for every feature row, with a given model version."""
    model = _model(spark, tables_dir, version)
    feats = table(spark, tables_dir, "txn_features")
    return score_features(feats, model).select(KEY, PREDICTION)


PREDICT_SQL = f"""WITH RECURSIVE {duck.scored_ctes(
    'r AS (SELECT transaction_id AS rk, * EXCLUDE (transaction_id) FROM txn_features)', '3')}
SELECT r.rk AS transaction_id, s.prediction FROM r JOIN scores s ON s.rk = r.rk"""


def score_by_key(spark: SparkSession, tables_dir: str, version: int = METRICS_VERSION) -> DataFrame:
    """Score requests that carry only keys: look features up, then predict."""
    model = _model(spark, tables_dir, version)
    reqs = table(spark, tables_dir, "score_requests").select("request_id", KEY)
    feats = table(spark, tables_dir, "txn_features")
    return score_keys(reqs, feats, model).select("request_id", KEY, PREDICTION, FOUND)


SCORE_BY_KEY_SQL = f"""WITH RECURSIVE {duck.scored_ctes(
    '''r AS (SELECT q.request_id AS rk, q.transaction_id AS tid, f.transaction_id IS NOT NULL AS found,
                    f.* EXCLUDE (transaction_id)
             FROM score_requests q LEFT JOIN txn_features f ON f.transaction_id = q.transaction_id)''', '2')}
SELECT r.rk AS request_id, r.tid AS transaction_id, s.prediction, r.found AS features_found
FROM r JOIN scores s ON s.rk = r.rk"""


def score_production_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score requests by key with whichever version is now in Production."""
    model = _production_model(spark, tables_dir)
    reqs = table(spark, tables_dir, "score_requests").select("request_id", KEY)
    feats = table(spark, tables_dir, "txn_features")
    return (score_keys(reqs, feats, model)
            .select("request_id", F.lit(model.version).cast("int").alias("model_version"), PREDICTION))


SCORE_PRODUCTION_MODEL_SQL = f"""WITH RECURSIVE {duck.PRODUCTION_CTE}, {duck.scored_ctes(
    '''r AS (SELECT q.request_id AS rk, f.* EXCLUDE (transaction_id)
             FROM score_requests q LEFT JOIN txn_features f ON f.transaction_id = q.transaction_id)''',
    '(SELECT version FROM production)')}
SELECT r.rk AS request_id, CAST((SELECT version FROM production) AS INTEGER) AS model_version, s.prediction
FROM r JOIN scores s ON s.rk = r.rk"""


def model_sql_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the Production model as SQL ``detect_anomaly`` and score feature rows through SQL."""
    model = _production_model(spark, tables_dir)
    register_sql_function(spark, model, "detect_anomaly")
    feats = table(spark, tables_dir, "txn_features")
    return feats.selectExpr(KEY, f"detect_anomaly({feature_args(model)}) AS prediction")


MODEL_SQL_FUNCTION_SQL = f"""WITH RECURSIVE {duck.PRODUCTION_CTE}, {duck.scored_ctes(
    'r AS (SELECT transaction_id AS rk, * EXCLUDE (transaction_id) FROM txn_features)',
    '(SELECT version FROM production)')}
SELECT r.rk AS transaction_id, s.prediction FROM r JOIN scores s ON s.rk = r.rk"""


def model_iterator_udf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score through an Arrow-batched UDF (model loaded once per task), called from SQL."""
    model = _production_model(spark, tables_dir)
    register_batch_udf(spark, model, "detect_anomaly_batch")
    feats = table(spark, tables_dir, "txn_features")
    return feats.selectExpr(KEY, f"detect_anomaly_batch({feature_args(model)}) AS prediction")


MODEL_ITERATOR_UDF_SQL = MODEL_SQL_FUNCTION_SQL


def score_by_key_asof(spark: SparkSession, tables_dir: str, version: int = METRICS_VERSION) -> DataFrame:
    """Score each request with its transaction's features as of the request time."""
    model = _model(spark, tables_dir, version)
    reqs = table(spark, tables_dir, "score_requests")
    versions = history.latest_versions(table(spark, tables_dir, "txn_feature_changes"))
    looked = history.asof_lookup(reqs, versions, "requested_at", features=list(TABLE_FEATURES))
    return (looked.withColumn(PREDICTION, model.prediction())
            .select("request_id", "updated_at", PREDICTION,
                    F.col("updated_at").isNotNull().alias(FOUND)))


SCORE_BY_KEY_ASOF_SQL = f"""WITH RECURSIVE
v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id, updated_at ORDER BY ingested_at DESC) AS rn
    FROM txn_feature_changes) WHERE rn = 1
),
m AS (
  SELECT q.request_id, q.transaction_id, v.updated_at, {", ".join(f'v."{c}"' for c in TABLE_FEATURES)}
  FROM score_requests q ASOF LEFT JOIN v ON q.transaction_id = v.transaction_id AND q.requested_at >= v.updated_at
),
{duck.scored_ctes('r AS (SELECT request_id AS rk, * EXCLUDE (request_id, transaction_id, updated_at) FROM m)', '2')}
SELECT m.request_id, m.updated_at, s.prediction, m.updated_at IS NOT NULL AS features_found
FROM m JOIN scores s ON s.rk = m.request_id"""


# -------------------------------------------------------------------- metrics
def label_confusion(spark: SparkSession, tables_dir: str, version: int = METRICS_VERSION) -> DataFrame:
    """Confusion counts per holdout side of every label row scored by a version."""
    model = _model(spark, tables_dir, version)
    labels = (table(spark, tables_dir, "txn_labels")
              .groupBy(KEY, LABEL).agg(F.count(F.lit(1)).alias("copies")))
    feats = table(spark, tables_dir, "txn_features")
    scored = score_keys(labels, feats, model)
    scored = scored.withColumn("side", side_of(F.col(KEY)))
    return metrics.confusion_counts(scored, label=LABEL, prediction=PREDICTION, side="side",
                                    weight="copies")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_confusion(spark, tables_dir)


CONFUSION_MATRIX_SQL = f"""{duck.label_confusion_sql('2')}
SELECT side, label, prediction, rows FROM conf"""


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    pc = metrics.per_class_metrics(label_confusion(spark, tables_dir))
    return pc.select("side", "class", "precision", "recall", "f1", "support")


PER_CLASS_METRICS_SQL = f"""{duck.label_confusion_sql('2')}
SELECT side, CAST(class AS INTEGER) AS class, precision, recall, f1, CAST(support AS BIGINT) AS support FROM prf"""


def weighted_prf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted precision, recall and F1 over all label rows (both sides together)."""
    conf = label_confusion(spark, tables_dir).groupBy("label", "prediction").agg(
        F.sum("rows").alias("rows"))
    return metrics.weighted_metrics(metrics.per_class_metrics(conf))


WEIGHTED_PRF_SQL = f"""{duck.label_confusion_sql('2')},
conf_all AS (SELECT label, prediction, sum(rows) AS rows FROM conf GROUP BY ALL),
pc AS (
  SELECT cls,
         sum(CASE WHEN label = cls AND prediction = cls THEN rows ELSE 0 END) AS tp,
         sum(CASE WHEN prediction = cls THEN rows ELSE 0 END) AS predicted,
         sum(CASE WHEN label = cls THEN rows ELSE 0 END) AS support,
         sum(rows) AS n
  FROM conf_all, (VALUES (0), (1)) c(cls) GROUP BY cls
),
pc2 AS (
  SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS p,
            CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS r FROM pc
),
pc3 AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f FROM pc2)
SELECT sum(support * p) / any_value(n) AS precision, sum(support * r) / any_value(n) AS recall,
       sum(support * f) / any_value(n) AS f1 FROM pc3"""


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted precision, recall and F1 per side, rounded half-even to 2 decimals."""
    pc = metrics.per_class_metrics(label_confusion(spark, tables_dir))
    return metrics.validation_report(metrics.weighted_metrics(pc))


VALIDATION_REPORT_SQL = f"""{duck.label_confusion_sql('2')},
w AS (
  SELECT side, sum(support * precision) / any_value(n) AS precision,
         sum(support * recall) / any_value(n) AS recall, sum(support * f1) / any_value(n) AS f1
  FROM prf GROUP BY side
)
SELECT name || '_' || side AS metric, round_even(value, 2) AS value
FROM (UNPIVOT w ON precision, recall, f1 INTO NAME name VALUE value)"""


# ------------------------------------------------------------------- registry
def production_version_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current stage of every model version, and since when."""
    return registry.current_stages(table(spark, tables_dir, "model_promotions"))


PRODUCTION_VERSION_RESOLVE_SQL = """
SELECT model_name, version, arg_max(stage, changed_at) AS stage, max(changed_at) AS since
FROM model_promotions GROUP BY model_name, version"""

PROMOTION_TIME = dt.datetime(2026, 3, 5, 0, 0, 0, tzinfo=dt.timezone.utc)


def promote_model_version(spark: SparkSession, tables_dir: str, version: int = 3,
                          at: dt.datetime = PROMOTION_TIME) -> DataFrame:
    """The promotion log after promoting a version to Production (archiving the previous one)."""
    log = table(spark, tables_dir, "model_promotions")
    return registry.promote(log, MODEL, version, at)


PROMOTE_MODEL_VERSION_SQL = f"""WITH {duck.PRODUCTION_CTE.strip()},
req AS (SELECT 'fraud_detector' AS model_name, 3 AS version, TIMESTAMPTZ '2026-03-05 00:00:00+00' AS req_at),
noop AS (SELECT count(*) > 0 AS yes FROM stage_now s, req WHERE s.model_name = req.model_name AND s.version = req.version AND s.stage = 'Production')
SELECT model_name, version, stage, changed_at FROM model_promotions
UNION ALL
SELECT model_name, version, 'Production', req_at FROM req WHERE NOT (SELECT yes FROM noop)
UNION ALL
SELECT s.model_name, s.version, 'Archived', req.req_at FROM stage_now s, req
WHERE s.model_name = req.model_name AND s.stage = 'Production' AND s.version <> req.version
  AND NOT (SELECT yes FROM noop)"""


def label_metrics(labels: DataFrame, features: DataFrame, model) -> DataFrame:
    """Unrounded weighted P/R/F1, fraud-class P/R and the scored row count of every label row."""
    agg = labels.groupBy(KEY, LABEL).agg(F.count(F.lit(1)).alias("copies"))
    scored = score_keys(agg, features, model)
    pc = metrics.per_class_metrics(
        metrics.confusion_counts(scored, label=LABEL, prediction=PREDICTION, weight="copies"))
    weighted = metrics.weighted_metrics(pc).unpivot([], ["precision", "recall", "f1"], "metric", "value")
    fraud = (pc.where(F.col("class") == 1)
             .select(F.col("precision").alias("fraud_precision"), F.col("recall").alias("fraud_recall"),
                     F.col("n").cast("double").alias("rows"))
             .unpivot([], ["fraud_precision", "fraud_recall", "rows"], "metric", "value"))
    return weighted.unionByName(fraud)
