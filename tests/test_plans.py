"""Physical-plan properties that matter at scale: pruned scans, no needless shuffles, no Python."""

import re

from txnscore.plans import feature_jobs, scoring_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_split_reads_one_column_without_shuffle(spark, sf01):
    plan = _plan(feature_jobs.split_history_live(spark, sf01))
    assert "Exchange" not in plan
    assert re.search(r"ReadSchema: struct<transaction_id:bigint>", plan)


def test_scoring_reads_only_the_model_features_and_stays_in_the_jvm(spark, sf01):
    plan = _plan(scoring_jobs.score_by_key(spark, sf01))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    feature_scan = [s for s in scans if "V14" in s]
    assert feature_scan, plan
    # version 2 splits on seven features; the other 24 columns are never read
    assert len(feature_scan[0].split(",")) == 8
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_label_metrics_preaggregate_before_the_join(spark, sf01):
    plan = _plan(scoring_jobs.confusion_matrix(spark, sf01))
    assert "HashAggregate" in plan and "ReadSchema: struct<transaction_id:bigint,fraud:int>" in plan
