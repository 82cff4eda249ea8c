"""Operator edge cases on small rows built here (some deliberately odd)."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscore.functions.trees import Node, Tree, TreeEnsemble, predict_arrays
from txnscore.operators import history, imputation, metrics
from txnscore.operators.featurestore import FeatureLookup, FeatureStore, FeatureTableError
from txnscore.operators.ids import with_dense_id
from txnscore.operators.lookup import lookup_frame
from txnscore.operators.windows import running_last
from txnscore.plans.tables import run_database

KV = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_merge_replaces_whole_rows_and_is_idempotent(spark):
    store = FeatureStore(spark, run_database("t_fs"))
    store.create_table("t", "k", KV)
    store.write_table("t", spark.createDataFrame([(1, 10), (2, 20)], KV))
    src = spark.createDataFrame([(2, None), (3, 30)], KV)
    for _ in range(2):
        store.write_table("t", src)
        assert _rows(store.read_table("t"), "k", "v") == [(1, 10), (2, None), (3, 30)]


@pytest.mark.parametrize("bad", [
    [(None, 1)],
    [(5, 1), (5, 2)],
])
def test_merge_rejects_bad_keys_and_keeps_table(spark, bad):
    store = FeatureStore(spark, run_database("t_fs"))
    store.create_table("t", "k", KV)
    store.write_table("t", spark.createDataFrame([(1, 10)], KV))
    with pytest.raises(FeatureTableError):
        store.write_table("t", spark.createDataFrame(bad, KV))
    assert _rows(store.read_table("t"), "k", "v") == [(1, 10)]


def test_merge_rejects_unknown_column(spark):
    store = FeatureStore(spark, run_database("t_fs"))
    store.create_table("t", "k", KV)
    with pytest.raises(FeatureTableError):
        store.write_table("t", spark.createDataFrame([(1, 1, 1)], "k bigint, v bigint, extra bigint"))


def test_create_twice_reports_and_drop_removes(spark):
    store = FeatureStore(spark, run_database("t_fs"))
    assert store.create_table("t", "k", KV, "desc")
    assert not store.create_table("t", "k", KV, "other")
    spec = store.get_table("t")
    assert spec.primary_keys == ["k"] and spec.description == "desc"
    store.drop_table("t")
    assert not store.table_exists("t")
    with pytest.raises(LookupError):
        store.get_table("t")


def test_change_log_replay_keeps_newer_correction(spark):
    store = FeatureStore(spark, run_database("t_fs"))
    store.create_table("t", "k", KV)
    store.write_table("t", spark.createDataFrame([(1, 10)], KV))
    schema = "k bigint, v bigint, o bigint"
    store.append_changes("t", spark.createDataFrame([(1, 11, 1)], schema), 0, order="o")
    store.append_changes("t", spark.createDataFrame([(1, 12, 2)], schema), 1, order="o")
    # made-up replay of the first change in a later batch
    store.append_changes("t", spark.createDataFrame([(1, 11, 3)], schema), 2, order="o")
    assert _rows(store.read_table("t"), "k", "v") == [(1, 12)]
    # a replayed batch id overwrites only its own partition
    store.append_changes("t", spark.createDataFrame([(1, 11, 3)], schema), 2, order="o")
    assert _rows(store.read_table("t"), "k", "v") == [(1, 12)]


def _keyed_store(spark):
    store = FeatureStore(spark, run_database("t_fs"))
    store.create_table("t", "k", KV)
    store.write_table("t", spark.createDataFrame([(1, 10), (2, 20)], KV))

    def send(batch_id, *rows, stream="a"):
        """Each row: key, value, order and the made-up text it was read from."""
        store.append_changes("t", spark.createDataFrame(list(rows), "k bigint, v bigint, o bigint, line string"),
                             batch_id, order="o", stream=stream, record="line")
        return _rows(store.read_table("t"), "k", "v")

    return store, send


def test_change_log_keeps_streams_apart_and_takes_corrections_back(spark):
    _, send = _keyed_store(spark)
    assert send(0, (1, 11, 0, "x")) == [(1, 11), (2, 20)]
    # another stream starts at batch 0 too
    assert send(0, (2, 21, 0, "y"), stream="b") == [(1, 11), (2, 21)]
    # a new record may bring back the stored value, or an earlier change
    assert send(1, (1, 10, 0, "x back")) == [(1, 10), (2, 21)]
    assert send(2, (1, 11, 0, "x again")) == [(1, 11), (2, 21)]
    # within a batch the later row wins; a batch written again keeps its place
    assert send(3, (1, 9, 9, "p"), (1, 8, 10, "q")) == [(1, 8), (2, 21)]
    assert send(1, (1, 10, 0, "x back")) == [(1, 8), (2, 21)]


def test_withdrawn_sources_leave_no_trace(spark):
    store = FeatureStore(spark, run_database("t_fs"))
    store.create_table("t", "k", KV)
    store.write_table("t", spark.createDataFrame([(1, 10), (2, 20)], KV))

    def send(batch_id, *rows):
        """Each row: key, value, the made-up text it was read from, and its file."""
        store.append_changes("t", spark.createDataFrame([(*r, i) for i, r in enumerate(rows)],
                                                        "k bigint, v bigint, line string, file string, o bigint"),
                             batch_id, order="o", record="line", source="file")

    def withdraw(*files):
        store.withdraw("t", spark.createDataFrame([(f,) for f in files], "f string"))
        return _rows(store.read_table("t"), "k", "v")

    send(0, (1, 11, "a", "good"), (3, 30, "b", "bad"), (2, 21, "c", "bad"))
    # "c" comes again, after a change that it must now replace
    send(1, (1, 12, "d", "bad"), (2, 22, "e", "good"), (2, 21, "c", "late"), (4, 40, "f", None))
    assert _rows(store.read_table("t"), "k", "v") == [(1, 12), (2, 22), (3, 30), (4, 40)]
    assert withdraw(None, "unknown") == [(1, 12), (2, 22), (3, 30), (4, 40)]
    kept = [(1, 11), (2, 21), (4, 40)]
    assert withdraw("bad") == kept and withdraw("bad", "bad") == kept
    # a batch written again stays withdrawn
    send(0, (1, 11, "a", "good"), (3, 30, "b", "bad"), (2, 21, "c", "bad"))
    assert _rows(store.read_table("t"), "k", "v") == kept
    store.compact("t")
    assert _rows(store.read_table("t"), "k", "v") == kept and withdraw("good") == kept
    # a record that only a withdrawn source had delivered is new when it comes from another
    send(2, (3, 30, "b", "mended"), (1, 11, "a", "mended"))
    assert _rows(store.read_table("t"), "k", "v") == [(1, 11), (2, 21), (3, 30), (4, 40)]


@pytest.mark.parametrize("fold", ["compact", "merge"])
def test_replay_after_folding_the_log_changes_nothing(spark, fold):
    store, send = _keyed_store(spark)
    send(0, (1, 11, 0, "x"))
    send(1, (1, 12, 0, "y"))
    if fold == "compact":
        store.compact("t")
    else:
        store.write_table("t", spark.createDataFrame([(3, 30)], KV))
    rest = [(2, 20)] + ([(3, 30)] if fold == "merge" else [])
    assert _rows(spark.table(f"{store.database}.t"), "k", "v") == [(1, 12), *rest]
    assert send(0, (1, 11, 0, "x")) == [(1, 12), *rest]
    store.compact("t")
    assert send(5, (1, 11, 0, "x")) == [(1, 12), *rest]
    assert send(6, (1, 11, 0, "new")) == [(1, 11), *rest]


@pytest.mark.parametrize("step", ["before", "after"])
def test_interrupted_compaction_changes_no_read(spark, monkeypatch, step):
    store, send = _keyed_store(spark)
    send(0, (1, 11, 0, "x"))
    before = send(1, (1, 12, 0, "y"))
    point = store._point_view

    def stop(spec, snapshot):
        if step == "after":
            point(spec, snapshot)
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "_point_view", stop)
    with pytest.raises(RuntimeError):
        store.compact("t")
    monkeypatch.undo()
    assert _rows(store.read_table("t"), "k", "v") == before
    store.compact("t")
    assert _rows(store.read_table("t"), "k", "v") == before
    assert send(7, (1, 11, 0, "x")) == before


def test_lookup_keeps_every_row(spark):
    keys = spark.createDataFrame([(1,), (1,), (9,)], "k bigint")
    feats = spark.createDataFrame([(1, 10)], KV)
    out = lookup_frame(keys, FeatureLookup("f", "k", ["v"]), feats, found_col="found")
    assert _rows(out, "k", "v", "found") == [(1, 10, True), (1, 10, True), (9, None, False)]


def test_modes_ignore_missing_and_break_ties_low(spark):
    vals = [9.0, 9.0, 5.0, 5.0, 2.0, 2.0, 7.0, 7.0, None, None, None, math.nan, math.nan, math.nan]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    assert imputation.fill_values(df, ["x"]) == {"x": 2.0}


def test_modes_error_names_empty_column(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "x double, empty double")
    with pytest.raises(ValueError, match="empty"):
        imputation.fill_values(df, ["x", "empty"])


def test_negative_zero_is_zero(spark):
    df = spark.createDataFrame([(-0.0,), (0.0,), (1.0,)], "x double")
    row = imputation.column_modes(df, ["x"]).collect()[0]
    assert row.mode == 0.0 and row.rows == 2


def _weighted(spark, pairs):
    df = spark.createDataFrame(pairs, "label int, prediction int")
    pc = metrics.per_class_metrics(metrics.confusion_counts(df))
    return metrics.weighted_metrics(pc).collect()[0]


def test_weighted_metrics_example(spark):
    pairs = [(0, 0)] * 6 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)]
    r = _weighted(spark, pairs)
    assert (round(r.precision, 6), round(r.recall, 6), round(r.f1, 6)) == (0.675, 0.7, 0.68)


def test_weighted_metrics_zero_denominator(spark):
    r = _weighted(spark, [(0, 0)] * 9 + [(1, 0)])
    assert round(r.precision, 6) == 0.81 and round(r.recall, 6) == 0.9


def _ts(s):
    return dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)


def test_asof_lookup_takes_latest_not_after(spark):
    versions = spark.createDataFrame([(1, _ts(10), "a"), (1, _ts(20), "b")],
                                     "transaction_id bigint, updated_at timestamp, f string")
    left = spark.createDataFrame([(i, 1, _ts(t)) for i, t in enumerate([5, 10, 15, 25])],
                                 "rid int, transaction_id bigint, at timestamp")
    out = history.asof_lookup(left, versions, "at", features=["f"])
    assert [r.f for r in sorted(out.collect(), key=lambda r: r.rid)] == [None, "a", "a", "b"]


def test_running_last_splits_a_hot_key_and_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(0, t, (t if rnd.random() < 0.3 else None)) for t in range(400)]
    rows += [(k, t, t if t % 3 == 0 else None) for k in range(1, 20) for t in range(10)]
    df = spark.createDataFrame(rows, "k int, t int, v int")
    got = {(r.k, r.t): r.out for r in running_last(df, ["k"], ["t"], "v", "out").collect()}
    last = {}
    for k, t, v in sorted(rows):
        if v is not None:
            last[k] = v
        assert got[(k, t)] == last.get(k)


def test_scd2_orders_by_sequence_not_arrival(spark):
    changes = spark.createDataFrame(
        [(1, _ts(30), _ts(1), 3.0), (1, _ts(10), _ts(2), 1.0), (1, _ts(20), _ts(3), 2.0)],
        "transaction_id bigint, updated_at timestamp, ingested_at timestamp, x double")
    out = history.scd2_history(changes, features=["x"])
    got = sorted((r.valid_from, r.valid_to) for r in out.collect())
    assert got == [(_ts(10).replace(tzinfo=None), _ts(20).replace(tzinfo=None)),
                   (_ts(20).replace(tzinfo=None), _ts(30).replace(tzinfo=None)),
                   (_ts(30).replace(tzinfo=None), None)] or got == [
        (_ts(10), _ts(20)), (_ts(20), _ts(30)), (_ts(30), None)]


def test_one_hot_unseen_is_all_zero(spark):
    fit = spark.createDataFrame([("a",), ("b",), ("missing",)], "c string")
    cats = imputation.fit_categories(fit, "c")
    enc = spark.createDataFrame([(0, "a"), (1, "missing"), (2, "z")], "i int, c string")
    out = enc.select("i", imputation.one_hot(F.col("c"), cats).alias("v")).orderBy("i").collect()
    assert [r.v for r in out] == [[1.0, 0.0, 0.0], [0.0, 0.0, 1.0], [0.0, 0.0, 0.0]]


def test_dense_ids_over_uneven_files(spark, scratch_dir):
    path = f"{scratch_dir}/uneven"
    spark.createDataFrame([(i,) for i in range(10)], "x int").repartition(3).write.parquet(path)
    spark.createDataFrame([], "x int").write.mode("append").parquet(path)
    out = with_dense_id(spark.read.parquet(path), "id").collect()
    assert sorted(r.id for r in out) == list(range(10))
    assert sorted(r.x for r in out) == list(range(10))


def _tiny_model():
    nodes = {0: Node("a", 1.0, 1, 2, None), 1: Node(None, None, None, None, 0.5),
             2: Node("b", 0.0, 3, 4, None), 3: Node(None, None, None, None, None),
             4: Node(None, None, None, None, -1.0)}
    return TreeEnsemble("m", 1, [Tree(0, 1.0, nodes)], {"a": 0.0}, ["a", "b"])


def test_tree_paths_sql_and_arrays_agree(spark):
    model = _tiny_model()
    rows = [(0.5, 5.0), (2.0, -1.0), (2.0, 1.0), (None, 3.0), (float("nan"), 3.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    sql = [r.p for r in df.select(model.prediction().alias("p")).collect()]
    arr = list(predict_arrays(model.to_arrays(), [[math.nan if v is None else v for v in r] for r in rows]))
    # a NULL leaf (row 2) leaves the score NULL: not flagged
    assert sql == arr == [1.0, 0.0, 0.0, 1.0, 1.0]


def test_running_last_agrees_with_a_plain_window_under_a_hot_key(spark):
    from pyspark.sql import Window

    wide = [F.sha2(F.concat(F.col("id"), F.lit(i)), 256).alias(f"p{i}") for i in range(4)]
    rows = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000).alias("k"),
        (F.col("id") * 37).cast("timestamp").alias("t"),
        F.when(F.col("id") % 50 < 2, F.col("id")).alias("v"), *wide)
    plain = F.last("v", ignorenulls=True).over(
        Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0))
    want = rows.select("k", "t", plain.alias("want"))
    for _ in range(2):
        got = running_last(rows, ["k"], ["t"], "v", "out")
        assert got.join(want, ["k", "t"]).where(~F.col("out").eqNullSafe(F.col("want"))).count() == 0
