"""What sinks and table streams promise, on small made-up rows: nothing lost, repeated or overwritten."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T
from txnscore.plans.tables import run_database
from txnscore.sinks import files as sinks
from txnscore.streaming import landing
from txnscore.streaming.core import LOCAL_LOG_WRITER, LOG_WRITER, run_available, write_batch_once

MOMENT = dt.datetime(2026, 3, 2, 1, 2, 3, 456789)
LABELS = [(1, 0, MOMENT), (1, 0, MOMENT), (2, 1, None)]
LABEL_SCHEMA = "transaction_id bigint, fraud int, labeled_at timestamp"


def counted(frame) -> Counter:
    return Counter(tuple(repr(v) for v in r) for r in frame.collect())


def test_a_new_table_is_never_overwritten_and_goes_with_its_database(spark):
    database = run_database("sink_test")
    labels = spark.createDataFrame(LABELS, LABEL_SCHEMA)
    sinks.save_new_table(labels, database, "outcomes")
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        sinks.save_new_table(labels.limit(1), database, "outcomes")
    kept = spark.table(f"{database}.outcomes")
    assert kept.dtypes == labels.dtypes and counted(kept) == counted(labels)
    sinks.drop_database(spark, database)
    with pytest.raises(AnalysisException, match="NOT_FOUND"):
        spark.table(f"{database}.outcomes").collect()


def test_chunked_files_replace_a_folder(spark, scratch_dir):
    rows = spark.createDataFrame([(i, None if i % 3 else float("nan") if i % 2 else i / 8) for i in range(50)] + [(7, None)], "id int, v double")
    folder = f"{scratch_dir}/chunks"
    sinks.write_json_chunked(rows.limit(5), folder)
    old = set(glob.glob(f"{folder}/*.json"))
    sinks.write_json_chunked(rows.repartition(3), folder, max_rows=7)
    files = glob.glob(f"{folder}/*.json")
    assert old and not old.intersection(files)
    lines = [open(f).read().splitlines() for f in files]
    assert all(1 <= len(x) <= 7 for x in lines) and len(files) >= 8
    records = [json.loads(x) for file in lines for x in file]
    assert len(records) == 51 and not any(v is None for r in records for v in r.values())
    assert counted(sinks.read_json(spark, folder, rows.schema)) == counted(rows)


def test_appending_leaves_earlier_files_alone(spark, scratch_dir):
    labels, folder = spark.createDataFrame(LABELS, LABEL_SCHEMA), f"{scratch_dir}/appended"
    state = lambda: {f: (os.stat(f).st_mtime_ns, open(f).read()) for f in glob.glob(f"{folder}/*.json")}
    sinks.append_json(labels, folder)
    first = state()
    sinks.append_json(labels, folder)
    both = state()
    assert first and first.items() < both.items()
    assert counted(sinks.read_json(spark, folder, labels.schema)) == counted(labels.union(labels))


def test_a_batch_that_failed_between_two_sinks_is_in_both_once(spark, scratch_dir, monkeypatch):
    schema = T.StructType([T.StructField("transaction_id", T.LongType())])
    for part in range(3):
        lines = [f'{{"transaction_id": {part + 1}{i}}}' for i in range(3)] + ['{"other": 1}', "{torn"]
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("append").text(f"{scratch_dir}/landing")
    paths = [f"{scratch_dir}/a", f"{scratch_dir}/b"]
    run = lambda: landing.stream_fanout(spark, f"{scratch_dir}/landing", schema, paths, f"{scratch_dir}/ck")

    def fails_once(batch, sink, batch_id, *more):
        if sink == paths[1] and batch_id == 1:
            raise OSError("the second sink is away")
        return write_batch_once(batch, sink, batch_id, *more)

    monkeypatch.setattr(landing, "write_batch_once", fails_once)
    with pytest.raises(Exception, match="second sink is away"):
        run()
    assert os.path.exists(f"{paths[0]}/batch_id=1") and not os.path.exists(f"{paths[1]}/batch_id=1")
    monkeypatch.setattr(landing, "write_batch_once", write_batch_once)
    run()
    run()
    a, b = [counted(spark.read.parquet(p).select("batch_id", "transaction_id")) for p in paths]
    assert a == b and sum(a.values()) == 12
    assert Counter(batch for batch, _ in a.elements()) == {"0": 4, "1": 4, "2": 4}


def test_a_local_checkpoint_is_written_without_shell_commands(spark, scratch_dir):
    seen = []

    def copy(stop_after: int | None = None) -> None:
        def write(batch, batch_id):
            if batch_id == stop_after:
                raise OSError("stopped")
            seen.append((batch.sparkSession.conf.get(LOG_WRITER, None), [r.id for r in batch.collect()]))
        stream = spark.readStream.schema("id bigint").option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/in")
        run_available(stream.writeStream.foreachBatch(write), f"{scratch_dir}/ck")

    for i in range(3):
        spark.createDataFrame([(i,)], "id bigint").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
    with pytest.raises(Exception, match="stopped"):
        copy(stop_after=1)
    assert spark.conf.get(LOG_WRITER, None) is None
    copy()
    copy()
    assert {writer for writer, _ in seen} == {LOCAL_LOG_WRITER}
    assert sorted(i for _, ids in seen for i in ids) == [0, 1, 2]
