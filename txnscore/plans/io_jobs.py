"""Jobs that write tables and files and read them back, and the raw-export load.

Output folders are taken under the shared checkpoint folder, one per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.operators.ids import with_dense_id
from txnscore.operators.projections import drop_label, label_projection
from txnscore.operators.splits import half_of, split_history_live
from txnscore.plans.tables import run_database, table
from txnscore.schema import DEFAULT_CUT, KEY, LABEL, RAW_LABEL
from txnscore.session import new_run_dir
from txnscore.sinks import files as sinks
from txnscore.sources.files import read_csv

CHUNK_ROWS = 100


def json_sink_chunked(spark: SparkSession, tables_dir: str, max_rows: int = CHUNK_ROWS,
                      directory: str | None = None) -> DataFrame:
    """Write the raw export as JSON files of at most ``max_rows`` rows, read it back."""
    raw = table(spark, tables_dir, "card_txn_raw")
    out = directory or new_run_dir(spark, "json-chunked")
    sinks.write_json_chunked(raw, out, max_rows)
    return sinks.read_json(spark, out, raw.schema)


JSON_SINK_CHUNKED_SQL = "SELECT * FROM card_txn_raw"


def json_sink_append(spark: SparkSession, tables_dir: str, directory: str | None = None) -> DataFrame:
    """Append the labels twice to an empty JSON directory and read it back."""
    labels = table(spark, tables_dir, "txn_labels")
    out = directory or new_run_dir(spark, "json-append")
    sinks.append_json(labels, out)
    sinks.append_json(labels, out)
    return sinks.read_json(spark, out, labels.schema)


JSON_SINK_APPEND_SQL = "SELECT * FROM txn_labels UNION ALL SELECT * FROM txn_labels"


def table_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the labels as a new managed table in a database made on demand; read it back.

    A second save under the same name fails and leaves the table as it was;
    dropping a database with cascade removes its tables (shown on a scratch
    database so the returned table stays readable).
    """
    labels = table(spark, tables_dir, "txn_labels")
    db = run_database("txnscore_tables")
    sinks.save_new_table(labels, db, "card_transaction_labels")
    try:
        sinks.save_new_table(labels, db, "card_transaction_labels")
    except Exception as err:  # the expected outcome: the table exists
        if "already exists" not in str(err).lower() and "TABLE_OR_VIEW_ALREADY_EXISTS" not in str(err):
            raise
    else:
        raise RuntimeError("saving over an existing table should fail")
    scratch = run_database("txnscore_scratch")
    sinks.save_new_table(labels.limit(1), scratch, "card_transaction_labels")
    sinks.drop_database(spark, scratch)
    if spark.catalog.databaseExists(scratch):
        raise RuntimeError("dropped database is still visible")
    return spark.table(f"`{db}`.`card_transaction_labels`")


TABLE_SINK_SQL = "SELECT * FROM txn_labels"


def load_raw_transactions(spark: SparkSession, csv_path: str, database: str, landing_dir: str,
                          cut: int = DEFAULT_CUT, max_rows: int = CHUNK_ROWS) -> DataFrame:
    """Load the raw CSV export into bronze, labels and features; stage the live half as JSON.

    Rows are numbered 0..n-1 in input order without gaps (repeats keep their
    own ids). Rows below ``cut`` form bronze; labels are its key with the
    label renamed ``fraud``; features are bronze without the label. Rows at
    or above ``cut`` go to JSON Lines files of at most ``max_rows`` rows, which
    replace earlier landing files. Table writes, which follow, fail if the tables exist.
    Returns every input row's id, half and label.
    """
    raw = read_csv(spark, csv_path, long_columns=["merchant_id"])
    label_col = next((c for c in raw.columns if c.lower() == RAW_LABEL.lower()), RAW_LABEL)
    raw = raw.withColumnRenamed(label_col, RAW_LABEL) if label_col != RAW_LABEL else raw
    numbered = with_dense_id(raw)
    sinks.create_database(spark, database)
    bronze_name = f"`{database}`.`anomaly_bronze`"
    history, live = split_history_live(numbered, cut)
    sinks.write_json_chunked(live, landing_dir, max_rows)
    history.write.mode("errorifexists").format("parquet").saveAsTable(bronze_name)
    bronze = spark.table(bronze_name)
    label_projection(bronze, KEY, RAW_LABEL, LABEL).write.mode("errorifexists") \
        .format("parquet").saveAsTable(f"`{database}`.`card_transaction_labels`")
    drop_label(bronze, RAW_LABEL).write.mode("errorifexists") \
        .format("parquet").saveAsTable(f"`{database}`.`card_transaction_features`")
    live_back = sinks.read_json(spark, landing_dir, numbered.schema)
    halves = bronze.select(KEY, RAW_LABEL).unionByName(live_back.select(KEY, RAW_LABEL))
    return halves.select(KEY, half_of(F.col(KEY), cut).alias("half"), F.col(RAW_LABEL).cast("int"))

