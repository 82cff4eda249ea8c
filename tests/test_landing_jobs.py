"""Jobs that load the raw export and sort out landing lines."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from txnscore.plans import io_jobs
from txnscore.plans.tables import run_database
from txnscore.sources import records


def test_reload_replaces_landing_files_and_keeps_tables(spark, scratch_dir):
    database, landing = run_database("t_load"), f"{scratch_dir}/landing"
    current = spark.catalog.currentDatabase()

    def load(rows):
        path = f"{scratch_dir}/{rows}"
        spark.range(rows).selectExpr("id AS Time", "id * 0.5 AS Amount", "id AS merchant_id", "id % 2 AS Class").coalesce(
            1).write.option("header", True).csv(path)
        return io_jobs.load_raw_transactions(spark, path, database, landing, cut=10, max_rows=4)

    halves = load(25).groupBy("half").count().collect()
    assert {r["half"]: r["count"] for r in halves} == {"history": 10, "live": 15}
    with pytest.raises(AnalysisException):
        load(17)
    files = spark.read.json(landing).selectExpr("transaction_id", "_metadata.file_path AS path")
    assert sorted(r[0] for r in files.select("transaction_id").collect()) == list(range(10, 17))
    assert max(r["count"] for r in files.groupBy("path").count().collect()) <= 4
    assert spark.table(f"{database}.card_transaction_features").count() == 10
    assert spark.catalog.currentDatabase() == current


def test_a_record_is_converted_once_for_all_its_fields(spark):
    # These lines are made up for the test.
    lines = ['{"ID": 1, "id": 2, "V1": 0.5, "other": [1]}', '{"v1": "0.5", "id": 1.5, "V2": 3}', "{}", "[]", "torn {"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    schema = T.StructType.fromDDL
    rows = records.parse_records(df, schema("id bigint, V1 double, V2 double, gone string")).collect()
    assert [tuple(r) for r in rows] == [(1, 0.5, None, None), (None, None, 3.0, None), (None, None, None, None)]

    def conversions(fields: int) -> int:
        parsed = records.parse_records(df, schema(", ".join(f"V{i} double" for i in range(fields))))
        return parsed._jdf.queryExecution().analyzed().toString().count("lambdafunction")

    assert conversions(20) == conversions(1)
