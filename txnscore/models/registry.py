"""Model versions and their stages, kept as an append-only promotion log.

Each row of the log records one stage change ``(model_name, version, stage,
changed_at)``. A version's stage is the stage of its latest row; promoting a
version to ``Production`` appends its row plus one ``Archived`` row for every
other version of the model that was in ``Production``, all at one instant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRODUCTION = "Production"
ARCHIVED = "Archived"
STAGING = "Staging"

PROMOTION_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("stage", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
])


def current_stages(log: DataFrame) -> DataFrame:
    """One row per (model_name, version): its stage and the time it took it."""
    latest = F.max_by(F.struct("stage", "changed_at"), "changed_at")
    return (log.groupBy("model_name", "version")
            .agg(latest.alias("s"))
            .select("model_name", "version", F.col("s.stage").alias("stage"),
                    F.col("s.changed_at").alias("since")))


def production_versions(log: DataFrame, model_name: str) -> DataFrame:
    return (current_stages(log.where(F.col("model_name") == model_name))
            .where(F.col("stage") == PRODUCTION))


def production_version(log: DataFrame, model_name: str) -> int:
    """The version now in Production; an error naming the model when there is none."""
    rows = production_versions(log, model_name).orderBy(F.col("since").desc()).limit(2).collect()
    if not rows:
        raise LookupError(f"model {model_name!r} has no version in stage {PRODUCTION}")
    return int(rows[0].version)


def promotion_rows(log: DataFrame, model_name: str, version: int,
                   at: dt.datetime, stage: str = PRODUCTION) -> DataFrame:
    """Rows a promotion appends: the new stage, plus archiving of the previous holders.

    Promoting a version that already holds the stage appends nothing.
    """
    stages = current_stages(log.where(F.col("model_name") == model_name))
    ts = F.lit(at).cast("timestamp")
    already = stages.where((F.col("version") == version) & (F.col("stage") == stage))
    new_row = (log.sparkSession.range(1)
               .select(F.lit(model_name).alias("model_name"),
                       F.lit(version).cast("int").alias("version"),
                       F.lit(stage).alias("stage"), ts.alias("changed_at"))
               .join(already.select("model_name"), "model_name", "left_anti"))
    if stage != PRODUCTION:
        return new_row
    archive = (stages.where((F.col("stage") == PRODUCTION) & (F.col("version") != version))
               .select("model_name", F.col("version").cast("int").alias("version"),
                       F.lit(ARCHIVED).alias("stage"), ts.alias("changed_at"))
               # nothing to archive when the promotion itself is a no-op
               .join(already.select("model_name"), "model_name", "left_anti"))
    return new_row.unionByName(archive)


def promote(log: DataFrame, model_name: str, version: int, at: dt.datetime,
            stage: str = PRODUCTION) -> DataFrame:
    """The log after a promotion request: every existing row plus the appended ones."""
    return log.select(*PROMOTION_SCHEMA.fieldNames()).unionByName(
        promotion_rows(log, model_name, version, at, stage))


def empty_log(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], PROMOTION_SCHEMA)
