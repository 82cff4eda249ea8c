"""Report jobs against reference SQL, and the parts that SQL cannot state against plain versions."""

import random

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from txnscore.models import training
from txnscore.models.export import model_tables
from txnscore.models.scoring import batch_udf, load_version
from txnscore.operators.activity import merchant_activity
from txnscore.operators.drift import feature_drift
from txnscore.plans import report_jobs as jobs
from txnscore.sources.records import infer_schema_rows

CASES = [
    (jobs.merchant_fraud_rates, jobs.MERCHANT_FRAUD_RATES_SQL),
    (jobs.merchant_velocity_features, jobs.MERCHANT_VELOCITY_FEATURES_SQL),
    (jobs.production_term_report, jobs.PRODUCTION_TERM_REPORT_SQL),
    (jobs.promote_best_version, jobs.PROMOTE_BEST_VERSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sf01, sql)


def test_promoting_again_changes_no_stage(spark, sf01, scratch_dir):
    root = f"{scratch_dir}/registry"
    first = {r.version: r.stage_after for r in jobs.promote_best_version(spark, sf01, root).collect()}
    again = jobs.promote_best_version(spark, sf01, root).collect()
    assert {r.version: r.stage_before for r in again} == first == {r.version: r.stage_after for r in again}
    assert list(first.values()).count("Production") == 1


def test_activity_of_a_busy_merchant(spark):
    rng = random.Random(5)
    times = [float(rng.randrange(0, 4 * 3600)) for _ in range(300)] + [0.0, 3600.0, 7200.0, 7200.0, None]
    rows = [(i, 1, t, 0.1) for i, t in enumerate(times)]
    got = merchant_activity(spark.createDataFrame(rows, "transaction_id long, merchant_id long, Time double, Amount double"))
    for r in got.collect():
        t = times[r.transaction_id]
        n = None if t is None else sum(1 for u in times if u is not None and t - 3600 <= u < t)
        assert r.merchant_txns_1h == n
        assert r.merchant_amount_1h == (None if n is None else pytest.approx(0.1 * n))


def test_drift_equals_plain_cumulative_shares(spark):
    rng = random.Random(7)
    old = [rng.choice([None, float("nan"), 1.0, rng.gauss(0, 1)]) for _ in range(900)]
    new = [rng.choice([None, 1.0, rng.gauss(0.5, 2)]) for _ in range(400)]
    sides = [spark.createDataFrame([(v, None) for v in side], "x double, empty double") for side in (old, new)]
    got = {r.feature: r for r in feature_drift(*sides, ["x", "empty"]).collect()}
    a, b = [[v for v in side if v is not None and v == v] for side in (old, new)]
    gap = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in a + b)
    assert got["x"].distance == pytest.approx(gap)
    assert got["x"].history_missing == pytest.approx(1 - len(a) / len(old))
    assert got["x"].live_missing == pytest.approx(1 - len(b) / len(new))
    assert got["empty"].distance is None and got["empty"].live_missing == 1.0


def test_exported_trees_predict_like_the_fitted_model(spark):
    rng = random.Random(3)
    rows = [(rng.gauss(0, 1), rng.choice([None, float(rng.randrange(5))])) for _ in range(500)]
    data = spark.createDataFrame([(a, b, float(a + (b or 0) > 2)) for a, b in rows], "V1 double, Amount double, fraud double")
    fitted = training.fit(data, ["V1", "Amount"], "fraud", training.BoostingParams(max_iter=5))
    nodes, fills = model_tables(spark, fitted, ["V1", "Amount"], "m", 4)
    model = load_version(nodes, fills, "m", 4)
    model.features = ["V1", "Amount"]
    both = fitted.transform(data).select("prediction", model.prediction().alias("own"),
                                         batch_udf(spark, model)("V1", "Amount").alias("batched"))
    assert both.where((F.col("prediction") != F.col("own")) | (F.col("own") != F.col("batched"))).count() == 0
    assert both.agg(F.sum("own")).first()[0] > 0


def test_review_queue_order(spark, sf01):
    feats = spark.createDataFrame([(1, 5.0, 1), (2, None, 1), (3, 9.0, 2), (4, 5.0, None), (5, float("nan"), 1), (6, 99.0, 1)],
                                  "transaction_id long, Amount double, merchant_id long")
    nodes = spark.createDataFrame([("m", 1, 0, 1.0, 0, None, None, None, None, 0.5)],
                                  spark.read.parquet(f"{sf01}/model_nodes.parquet").schema)
    fills = spark.createDataFrame([], "model_name string, version int, feature string, fill_value double")
    labels = spark.createDataFrame([(6, 0), (6, 0)], "transaction_id long, fraud int")
    merchants = spark.createDataFrame([(1, "A", "fuel")], "merchant_id long, merchant_name string, category string")
    rows = jobs.review_queue(feats, labels, merchants, load_version(nodes, fills, "m", 1)).orderBy("position").collect()
    assert [(r.position, r.transaction_id) for r in rows] == [(1, 3), (2, 1), (3, 4), (4, 2), (5, 5)]
    assert rows[0].merchant_name is None and rows[1].category == "fuel" and rows[0].prediction == 1.0


def test_inferred_types(spark):
    lines = ['{"a": 1, "b": true, "c": true, "d": null, "e": 1}', '{"a": 2.5, "b": false, "c": 1, "e": "x"}', "torn {"]
    rows = infer_schema_rows(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert {r.field: r.type for r in rows} == {"a": "double", "b": "boolean", "c": "string", "d": "string", "e": "string"}
