"""Jobs that train, evaluate, package, register and apply the fraud classifier.

Training sets are built by key lookup (labels left-joined to the feature
table), split by a hash of the key (seed 123, 25% test), imputed with modes of
the training side and fitted with MLlib's boosted trees, all on the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.models import training
from txnscore.models.export import model_tables
from txnscore.models.package import ModelPackage
from txnscore.models.registry import PRODUCTION
from txnscore.models.scoring import (FOUND, PREDICTION, feature_args, load_production, register_batch_udf,
                                     score_keys)
from txnscore.models.versions import ModelRegistry
from txnscore.operators import metrics, splits
from txnscore.operators.featurestore import FeatureLookup, FeatureStore
from txnscore.operators.ids import with_dense_id
from txnscore.operators.lookup import create_training_set
from txnscore.operators.projections import drop_label, label_projection
from txnscore.plans.tables import run_database, table
from txnscore.schema import DEFAULT_MODEL_NAME, KEY, LABEL, RAW_LABEL, TABLE_FEATURES
from txnscore.session import new_run_dir
from txnscore.streaming.core import VersionedOutput
from txnscore.streaming.features import stream_score

REGISTERED_MODEL = "anomaly_detection_model"
FEATURE_TABLE = "transaction_features"


def labelled_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[FeatureLookup]]:
    """Every label row (repeats kept) with the feature table's columns by key."""
    labels = table(spark, tables_dir, "txn_labels").select(KEY, LABEL)
    feats = table(spark, tables_dir, "txn_features")
    names = [c for c in feats.columns if c != KEY]
    lookups = [FeatureLookup("txn_features", KEY, names)]
    ts = create_training_set(labels, lookups, LABEL, [], lambda _: feats)
    return ts.load_df(), lookups


def train_boosted_trees(spark: SparkSession, tables_dir: str,
                        params: training.BoostingParams | None = None) -> DataFrame:
    """Fit on the training side; predictions for every testing row (repeats included)."""
    rows, _ = labelled_rows(spark, tables_dir)
    train, test = splits.train_test_split(rows)
    model = training.fit(train, list(TABLE_FEATURES), LABEL, params)
    return training.predict(model, test, list(TABLE_FEATURES), keep=[KEY, LABEL])


def evaluation_metrics(scored: DataFrame) -> list[tuple[str, float]]:
    """The eight reported numbers: weighted P/R/F1 per side and fraud-class P/R on the holdout."""
    conf = metrics.confusion_counts(scored, label=LABEL, prediction=training.PREDICTION, side="side")
    pc = metrics.per_class_metrics(conf).cache()
    out = {}
    for r in metrics.weighted_metrics(pc).collect():
        for m in ("precision", "recall", "f1"):
            out[f"{m}_{r.side}"] = r[m]
    for r in pc.where((F.col("side") == "testing") & (F.col("class") == 1)).collect():
        out["fraud_precision_testing"] = r.precision
        out["fraud_recall_testing"] = r.recall
    pc.unpersist()
    order = ["precision_training", "recall_training", "f1_training", "precision_testing",
             "recall_testing", "f1_testing", "fraud_precision_testing", "fraud_recall_testing"]
    return [(k, float(out[k])) for k in order]


def train_register_model(spark: SparkSession, tables_dir: str,
                         params: training.BoostingParams | None = None,
                         registry_root: str | None = None) -> DataFrame:
    """Train, report metrics, refit on all rows, package with lookups, register and promote."""
    rows, lookups = labelled_rows(spark, tables_dir)
    features = list(TABLE_FEATURES)
    rows = rows.withColumn("side", splits.side_of(F.col(KEY))).cache()
    train = rows.where(F.col("side") == "training")
    model = training.fit(train, features, LABEL, params)
    scored = training.predict(model, rows, features, keep=[KEY, LABEL, "side"])
    values = evaluation_metrics(scored)
    report = spark.createDataFrame(values, "metric string, value double") \
                  .select("metric", F.bround("value", 2).alias("value"))

    final = training.fit(rows, features, LABEL, params)
    rows.unpersist()
    root = registry_root or new_run_dir(spark, "model-registry")
    reg = ModelRegistry(spark, root)
    source = f"{root}/artifacts/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    ModelPackage(final, lookups, features, LABEL).save(spark, source)
    report.write.mode("overwrite").parquet(f"{source}/metrics")
    version = reg.register(REGISTERED_MODEL, source)
    reg.transition(REGISTERED_MODEL, version, PRODUCTION)
    return spark.read.parquet(f"{source}/metrics")


def refit_and_package(spark: SparkSession, tables_dir: str,
                      params: training.BoostingParams | None = None,
                      package_dir: str | None = None) -> DataFrame:
    """Fit on every labelled row, save with its lookups, reload in a new session, score keys."""
    rows, lookups = labelled_rows(spark, tables_dir)
    features = list(TABLE_FEATURES)
    model = training.fit(rows, features, LABEL, params)
    path = package_dir or new_run_dir(spark, "model-package")
    ModelPackage(model, lookups, features, LABEL).save(spark, path)

    fresh = spark.newSession()
    package = ModelPackage.load(fresh, path)
    requests = table(fresh, tables_dir, "score_requests").select("request_id", KEY)
    return package.score_keys(requests, lambda lk: table(fresh, tables_dir, lk.table_name),
                              keep=["request_id"])


def flag_live_transactions(spark: SparkSession, tables_dir: str,
                           params: training.BoostingParams | None = None) -> DataFrame:
    """Which live-half transactions does the model flag?

    Number the raw export densely, cut it in half, keep history labels and
    features, upsert live features onto the feature table, train on the
    history half and score every live key through a lookup in the table.
    """
    bronze = with_dense_id(table(spark, tables_dir, "card_txn_raw"))
    n = bronze.count()
    cut = n // 2
    history, live = splits.split_history_live(bronze, cut)
    labels = label_projection(history, KEY, RAW_LABEL, LABEL)
    hist_features = drop_label(history, RAW_LABEL)
    live_features = drop_label(live, RAW_LABEL)

    store = FeatureStore(spark, run_database("txnscore_live"))
    store.create_table(FEATURE_TABLE, KEY, hist_features.schema, "card transaction features")
    store.write_table(FEATURE_TABLE, hist_features, mode="merge")
    store.write_table(FEATURE_TABLE, live_features, mode="merge")

    names = [c for c in hist_features.columns if c != KEY]
    lookups = [FeatureLookup(FEATURE_TABLE, KEY, names)]
    ts = create_training_set(labels, lookups, LABEL, [KEY], store.read_for_lookup)
    model = training.fit(ts.load_df(), names, LABEL, params)
    package = ModelPackage(model, lookups, names, LABEL)
    keys = live_features.select(KEY)
    return package.score_keys(keys, store.read_for_lookup, keep=[KEY])


def retrain_and_score(spark: SparkSession, tables_dir: str, request_stream: DataFrame, requests: DataFrame,
                      params: training.BoostingParams | None = None) -> DataFrame:
    """Retrain the classifier, promote it, and score requests by key with the version now in Production.

    The fitted trees are stored in the form of ``model_nodes`` and
    ``model_fill_values``, so every way of scoring takes them up: in batch, as a
    stream (``request_stream`` holds the same requests), and through the SQL
    function ``detect_anomaly``. Returns the three predictions side by side.
    """
    rows, _ = labelled_rows(spark, tables_dir)
    features = list(TABLE_FEATURES)
    fitted = training.fit(rows, features, LABEL, params)

    root = new_run_dir(spark, "model-registry")
    reg = ModelRegistry(spark, root)
    reg.adopt_promotions(table(spark, tables_dir, "model_promotions"))
    source = f"{root}/artifacts/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    version = reg.register(DEFAULT_MODEL_NAME, source)
    for part, frame in zip(("nodes", "fills"), model_tables(spark, fitted, features, DEFAULT_MODEL_NAME, version)):
        frame.write.parquet(f"{source}/{part}")
    reg.transition(DEFAULT_MODEL_NAME, version, PRODUCTION)

    current = reg.source(DEFAULT_MODEL_NAME, reg.production_version(DEFAULT_MODEL_NAME))
    model = load_production(spark.read.parquet(f"{current}/nodes"), spark.read.parquet(f"{current}/fills"),
                            reg.promotions(), DEFAULT_MODEL_NAME)
    stored = table(spark, tables_dir, "txn_features")
    # Fifty trees are too large for one expression, hence the batched function.
    predicted = register_batch_udf(spark, model, "detect_anomaly")
    scored = score_keys(requests.select("request_id", KEY), stored, model, keep_features=True, prediction=predicted)
    both = scored.selectExpr("request_id", KEY, f"{model.version} AS model_version", FOUND, PREDICTION,
                             f"detect_anomaly({feature_args(model)}) AS sql_prediction")
    streamed = stream_score(spark, request_stream, lambda keys: stored.join(keys.distinct(), KEY, "left_semi"), model,
                            VersionedOutput(spark, new_run_dir(spark, "streamed-scores")), keep=("request_id",),
                            prediction=predicted)
    return (both.join(spark.read.parquet(streamed).select("request_id", F.col(PREDICTION).alias("stream_prediction")),
                      "request_id")
            .select("request_id", KEY, "model_version", FOUND, PREDICTION, "stream_prediction", "sql_prediction"))
