"""Learned models: quality floors on the holdout, and equal predictions after save and reload."""

import os

from pyspark.sql import functions as F

from txnscore.models import training
from txnscore.models.package import ModelPackage
from txnscore.models.versions import ModelRegistry
from txnscore.plans import training_jobs
from txnscore.plans.tables import table
from txnscore.schema import KEY, LABEL, TABLE_FEATURES


def test_boosted_trees_find_holdout_frauds(spark):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = training_jobs.train_boosted_trees(spark, sf).collect()
    tp = sum(1 for r in rows if r.fraud == 1 and r.prediction == 1.0)
    fn = sum(1 for r in rows if r.fraud == 1 and r.prediction == 0.0)
    fp = sum(1 for r in rows if r.fraud == 0 and r.prediction == 1.0)
    assert tp + fn >= 20
    assert tp / (tp + fn) >= 0.5 and tp / (tp + fp) >= 0.5


def test_package_reload_predicts_the_same(spark, sf01, scratch_dir):
    rows, lookups = training_jobs.labelled_rows(spark, sf01)
    params = training.BoostingParams(max_iter=5, max_depth=3)
    model = training.fit(rows, list(TABLE_FEATURES), LABEL, params)
    package = ModelPackage(model, lookups, list(TABLE_FEATURES), LABEL)
    path = os.path.join(scratch_dir, "package")
    package.save(spark, path)
    reloaded = ModelPackage.load(spark.newSession(), path)
    requests = table(spark, sf01, "score_requests").select("request_id", KEY)

    def reader(lk):
        return table(spark, sf01, lk.table_name)

    before = {r.request_id: r.prediction for r in package.score_keys(requests, reader, ["request_id"]).collect()}
    after = {r.request_id: r.prediction for r in reloaded.score_keys(requests, reader, ["request_id"]).collect()}
    assert before == after and len(before) == requests.count()
    assert reloaded.lookups[0].table_name == "txn_features"


def test_register_and_promote(spark, sf01, scratch_dir):
    report = training_jobs.train_register_model(spark, sf01, training.BoostingParams(max_iter=5, max_depth=3),
                                                registry_root=os.path.join(scratch_dir, "registry"))
    metrics = {r.metric: r.value for r in report.collect()}
    assert set(metrics) == {"precision_training", "recall_training", "f1_training", "precision_testing",
                            "recall_testing", "f1_testing", "fraud_precision_testing", "fraud_recall_testing"}
    assert metrics["recall_testing"] >= 0.95
    assert all(v == round(v, 2) for v in metrics.values())
    reg = ModelRegistry(spark, os.path.join(scratch_dir, "registry"))
    assert reg.production_version(training_jobs.REGISTERED_MODEL) == 1
    assert reg.versions().where(F.col("version") == 1).count() == 1
