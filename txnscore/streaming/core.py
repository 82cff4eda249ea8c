"""Running Structured Streaming queries to completion, replay-safely.

Every query here is checkpointed. ``run_available`` processes everything the
source has and stops (``Trigger.AvailableNow``), which honours per-trigger
rate limits. Micro-batch writers go through :func:`write_batch_once`, which
writes batch ``N`` into its own ``batch_id=N`` folder: a retried or replayed
batch overwrites (or skips) only its own output, so at-least-once delivery of
``foreachBatch`` still yields exactly-once results.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from txnscore import fs

BATCH_DIR = "batch_id={}"
LOG_WRITER = "spark.sql.streaming.checkpointFileManagerClass"
LOCAL_LOG_WRITER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@contextmanager
def quick_local_logs(checkpoint: str) -> Iterator[None]:
    """While a stream runs, write the logs of a local checkpoint without starting a process for each file.

    On a local disk Spark's default starts shell commands to rename a log file, several times per
    micro-batch, and is no more atomic for it. Other stores, and a session that names its own way, keep theirs.
    """
    spark = SparkSession.active()
    if spark.conf.get(LOG_WRITER, None) or not fs.is_local(spark, checkpoint):
        yield
        return
    spark.conf.set(LOG_WRITER, LOCAL_LOG_WRITER)
    try:
        yield
    finally:
        spark.conf.unset(LOG_WRITER)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start the query on everything available now, wait until it stops."""
    with quick_local_logs(checkpoint):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_DIR.format(int(batch_id))}"


def write_batch_once(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet",
                     options: dict | None = None) -> bool:
    """Write one micro-batch's rows under ``root/batch_id=N``; skip if already committed.

    Returns False when the batch had been written completely before (a
    replay), so the caller's downstream readers never see rewritten files.
    """
    target = batch_dir(root, batch_id)
    if fs.exists(df.sparkSession, f"{target}/_SUCCESS"):
        return False
    writer = df.write.mode("overwrite").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(target)
    return True


def read_batches(spark: SparkSession, root: str, schema, fmt: str = "parquet",
                 options: dict | None = None) -> DataFrame:
    """All committed batches of a batch-folder sink (``batch_id`` comes from the folder name)."""
    reader = spark.read.format(fmt).schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(root)


def foreach_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a micro-batch function so its batch is computed once for all its writes."""
    def run(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist()
        try:
            fn(cached, batch_id)
        finally:
            cached.unpersist()
    return run


class VersionedOutput:
    """A stream's output and checkpoint, kept per run so a full refresh never appends twice.

    ``root/runs/<n>/data`` and ``root/runs/<n>/checkpoint`` belong to run ``n``;
    ``root/CURRENT`` names the run readers see. Resuming reuses the current
    run's checkpoint and output; a full refresh starts run ``n + 1`` with a new
    checkpoint and a new output folder, and switches readers to it when the
    refresh has completed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self) -> int | None:
        pointer = f"{self.root}/CURRENT"
        if not fs.exists(self.spark, pointer):
            return None
        return int(fs.read_text(self.spark, pointer).strip())

    def run_paths(self, run: int) -> tuple[str, str]:
        base = f"{self.root}/runs/{run:06d}"
        return f"{base}/data", f"{base}/checkpoint"

    def start(self, refresh: bool = False) -> tuple[int, str, str]:
        """The run to write: the current one, or a new one on refresh (or first use)."""
        cur = self.current()
        if not refresh:
            # resume the committed run, or the first run if it never committed
            run = 0 if cur is None else cur
        else:
            run = 0 if cur is None else cur + 1
            while fs.exists(self.spark, f"{self.root}/runs/{run:06d}"):
                run += 1
        data, ckpt = self.run_paths(run)
        return run, data, ckpt

    def commit(self, run: int) -> None:
        fs.write_text(self.spark, f"{self.root}/CURRENT", str(run))

    def data_path(self) -> str:
        cur = self.current()
        if cur is None:
            raise LookupError(f"no committed run under {self.root}")
        return self.run_paths(cur)[0]
