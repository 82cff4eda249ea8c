"""Corpus jobs over whole tables; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.llm import (byte_bpe, context_mixing, licenses, packing, periodic_runs, quality_classifier, quality_rules,
                          simhash, token_counts, warc)
from txnscore.session import new_run_dir

TOKEN_LIMIT = 2048
# Grades of the rated documents, from worst to best.
TOXIC, POOR, GOOD = 0, 1, 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives, equal ones once, and list what the archives hold."""
    folder = new_run_dir(spark, "archives")
    records = warc.mark_revisits(_table(spark, tables_dir, "pages"), "page_id", "url", "html")
    warc.write_archives(records, folder, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return warc.read_archives(spark, folder, payloads=False).select(
        F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"), "target_uri", "valid")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a training context."""
    docs = _table(spark, tables_dir, "documents")
    counted = token_counts.count_tokens(
        docs.select("doc_id", "text"), "doc_id", "text", _tokenizer("word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def check_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics of every document and the verdict of the quality rules, by language."""
    return quality_rules.apply_rules(
        _table(spark, tables_dir, "documents"), good_labels(spark, tables_dir), "doc_id", "text", "lang"
    ).select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "base_failed", "kept")


def good_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = _table(spark, tables_dir, "labels")
    return labels.select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"))


def graded_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    grade = F.when(F.col("toxic") == 1, TOXIC).when(F.col("quality") == 0, POOR).when(F.col("quality") == 1, GOOD)
    return _table(spark, tables_dir, "labels").select(F.col("doc_id").alias("id"), grade.alias("grade"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document as a digest, and that of the text decoded from them."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_texts(_table(spark, tables_dir, "documents"), "doc_id", "text", ranks)
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near copies."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), "doc_id", "text")
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                        "component_id")


def scan_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence sentences and licences found in every document."""
    return licenses.find_licences(_table(spark, tables_dir, "documents"), "doc_id", "text")


def grade_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is likely a good one."""
    return grade(_table(spark, tables_dir, "documents"), spark, tables_dir).withColumnRenamed("id", "doc_id")


def grade(docs: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    model = quality_classifier.train(docs, graded_labels(spark, tables_dir), "doc_id", "text", GOOD + 1)
    return quality_classifier.grade_texts(docs, model, "doc_id", "text", least_grade=GOOD)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length bucket and batch of every document for a model that reads bytes."""
    return pack(_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def pack(docs: DataFrame) -> DataFrame:
    return packing.pack(docs.select("doc_id", F.octet_length("text").alias("n_bytes")), "doc_id", "n_bytes")


def describe_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the most repeated one, and digests.

    ``docs`` holds ``doc_id`` and ``text``. The run with the greatest exact length by period is given by its ``start``,
    ``length``, ``period`` and ``exponent_milli``, thousandths of a repeat rounded down; all are NULL without runs.
    """
    found = periodic_runs.periodic_runs(docs, "doc_id", "text")
    # Fractions are compared by cross-multiplication; runs come by start and period, so the first of equals stays.
    most = F.reduce(F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    digest = F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, F.lit("\n")).otherwise("")), 256)
    return found.select("id", "runs", "collapsed", most.alias("most")).select(
        F.col("id").alias("doc_id"), F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        digest.alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a language model of nine tenths of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = context_mixing.score_texts(docs, "doc_id", "text", ~held_out).withColumnRenamed("id", "doc_id")
    return scored.withColumn("held_out", held_out)
