"""Feature-table, lookup, history and preparation jobs against their reference SQL."""

import pyarrow.parquet as pq
import pytest

from tests.oracle import assert_same_rows
from txnscore.plans import feature_jobs as jobs

NAMES = [
    "global_max", "split_history_live", "drop_label", "select_features", "train_test_split",
    "ingest_timestamp", "column_modes", "impute_most_frequent", "assemble_features",
    "impute_constant", "one_hot_encode", "feature_lookup", "training_set",
    "training_set_with_merchant", "feature_table_create", "feature_upsert",
    "feature_table_backfill", "feature_history_upsert", "feature_lookup_asof",
    "apply_changes_scd2", "scd2_current_rows", "point_in_time_training_set",
]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf01, name):
    job = getattr(jobs, name)
    assert_same_rows(job(spark, sf01), sf01, getattr(jobs, name.upper() + "_SQL"))


def test_dense_row_id_follows_file_order(spark, sf01):
    raw = pq.read_table(f"{sf01}/card_txn_raw.parquet").to_pylist()
    got = sorted(jobs.dense_row_id(spark, sf01).collect(), key=lambda r: r.transaction_id)
    assert [r.transaction_id for r in got] == list(range(len(raw)))
    for exp, row in zip(raw, got):
        assert row.Time == exp["Time"] and row.Class == exp["Class"]
        assert row.merchant_id == exp["merchant_id"]


def test_label_projection_keeps_class_as_fraud(spark, sf01):
    raw = pq.read_table(f"{sf01}/card_txn_raw.parquet").column("Class").to_pylist()
    got = {r.transaction_id: r.fraud for r in jobs.label_projection(spark, sf01).collect()}
    assert got == dict(enumerate(raw))


def test_encode_mixed_features_shapes(spark, sf01):
    rows = jobs.encode_mixed_features(spark, sf01).collect()
    assert len(rows) == pq.read_metadata(f"{sf01}/txn_features.parquet").num_rows
    width = {len(r.category_vec) for r in rows}
    assert len(width) == 1
    for r in rows:
        assert len(r.numeric) == 30 and all(v == v for v in r.numeric)
        assert sum(r.category_vec) == 1.0
        assert r.card_present is not None
