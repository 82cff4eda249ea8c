"""Small file-system calls through Hadoop's FileSystem API.

Paths may be local, HDFS or object stores: whatever the session's Hadoop
configuration can open. Only metadata-sized files (specs, pointers, stored
schemas) are written here; data always goes through Spark's writers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_local(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` lies on a local disk."""
    fs, _ = _fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str, dirs_only: bool = False) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is absent)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        if dirs_only and not st.isDirectory():
            continue
        out.append(st.getPath().getName())
    return sorted(out)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it atomically where the store allows."""
    fs, p = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p):
        fs.delete(p, False)
    fs.rename(tmp, p)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
