"""Prepares a text corpus for training: a few filters, then packing into batches.

Each stage takes the documents that the stages before it kept and returns
documents with the same columns; the last one returns the batches instead.
:func:`run` stores the result of every stage, so a lost executor never costs
more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.llm import quality_rules, queries, simhash
from txnscore.session import new_run_dir


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id is not in ``rejected``; those without an id stay."""
    return docs.join(rejected.select(F.col("id").alias("rejected_id")),
                     F.col("doc_id") == F.col("rejected_id"), "left_anti")


def keep_good_grades(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic and poor documents by a classifier trained on the rated ones."""
    return _without(docs, queries.grade(docs, spark, tables_dir).where(~F.col("selected")))


def keep_by_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language."""
    judged = quality_rules.apply_rules(docs, queries.good_labels(spark, tables_dir), "doc_id", "text", "lang")
    return _without(docs, judged.where(~F.col("kept")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    found = simhash.near_duplicates(docs, "doc_id", "text")
    return _without(docs, found.where(F.col("id") != F.col("component_id")))


def pack_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Assign the remaining documents to training batches of similar length."""
    return queries.pack(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good_grades),
    ("quality rules", keep_by_rules),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the batches."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
