"""Scoring, metric and registry jobs against their reference SQL."""

import pytest

from tests.oracle import assert_same_rows
from txnscore.plans import scoring_jobs as jobs

CASES = [
    (jobs.predict, jobs.PREDICT_SQL),
    (jobs.score_by_key, jobs.SCORE_BY_KEY_SQL),
    (jobs.score_production_model, jobs.SCORE_PRODUCTION_MODEL_SQL),
    (jobs.model_sql_function, jobs.MODEL_SQL_FUNCTION_SQL),
    (jobs.model_iterator_udf, jobs.MODEL_ITERATOR_UDF_SQL),
    (jobs.score_by_key_asof, jobs.SCORE_BY_KEY_ASOF_SQL),
    (jobs.confusion_matrix, jobs.CONFUSION_MATRIX_SQL),
    (jobs.per_class_metrics, jobs.PER_CLASS_METRICS_SQL),
    (jobs.weighted_prf, jobs.WEIGHTED_PRF_SQL),
    (jobs.validation_report, jobs.VALIDATION_REPORT_SQL),
    (jobs.production_version_resolve, jobs.PRODUCTION_VERSION_RESOLVE_SQL),
    (jobs.promote_model_version, jobs.PROMOTE_MODEL_VERSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sf01, sql)


def test_sql_function_equals_dataframe_path(spark, sf01):
    a = {r.transaction_id: r.prediction for r in jobs.model_sql_function(spark, sf01).collect()}
    b = {r.transaction_id: r.prediction for r in jobs.model_iterator_udf(spark, sf01).collect()}
    assert a == b and len(a) > 0
