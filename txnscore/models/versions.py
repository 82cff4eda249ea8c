"""A model registry kept as two append-only Parquet tables under one folder.

``versions`` holds one row per registered version (name, version, source
path, registration time); ``promotions`` is the stage-change log read by
:mod:`txnscore.models.registry`. Appends are the only writes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscore import fs
from txnscore.models import registry

VERSION_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("source", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
])


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _versions_path(self) -> str:
        return f"{self.root}/versions"

    @property
    def _promotions_path(self) -> str:
        return f"{self.root}/promotions"

    def versions(self) -> DataFrame:
        if not fs.exists(self.spark, self._versions_path):
            return self.spark.createDataFrame([], VERSION_SCHEMA)
        return self.spark.read.schema(VERSION_SCHEMA).parquet(self._versions_path)

    def promotions(self) -> DataFrame:
        if not fs.exists(self.spark, self._promotions_path):
            return registry.empty_log(self.spark)
        return self.spark.read.schema(registry.PROMOTION_SCHEMA).parquet(self._promotions_path)

    def adopt_promotions(self, log: DataFrame) -> None:
        """Start the promotion log from one kept elsewhere; a log that exists stays as it is."""
        if not fs.exists(self.spark, self._promotions_path):
            log.select(*registry.PROMOTION_SCHEMA.fieldNames()).write.parquet(self._promotions_path)

    def register(self, model_name: str, source: str, at: dt.datetime | None = None) -> int:
        """Append a new version of the model and return its number, one above any known so far."""
        latest = (self.versions().select("model_name", "version")
                  .union(self.promotions().select("model_name", "version"))
                  .where(F.col("model_name") == model_name).agg(F.max("version").alias("v")).first().v)
        version = int(latest or 0) + 1
        at = at or dt.datetime.now(dt.timezone.utc)
        row = self.spark.createDataFrame([(model_name, version, source, at)], VERSION_SCHEMA)
        row.write.mode("append").parquet(self._versions_path)
        return version

    def transition(self, model_name: str, version: int, stage: str = registry.PRODUCTION,
                   at: dt.datetime | None = None) -> None:
        """Record a stage change; promoting to Production archives the previous holders."""
        at = at or dt.datetime.now(dt.timezone.utc)
        rows = registry.promotion_rows(self.promotions(), model_name, version, at, stage)
        # A handful of rows (one per version of the model); materialised before
        # appending so the write does not read the folder it appends to.
        rows = self.spark.createDataFrame(rows.collect(), registry.PROMOTION_SCHEMA)
        rows.write.mode("append").parquet(self._promotions_path)

    def production_version(self, model_name: str) -> int:
        return registry.production_version(self.promotions(), model_name)

    def source(self, model_name: str, version: int) -> str:
        row = (self.versions().where((F.col("model_name") == model_name) & (F.col("version") == version))
               .select("source").first())
        if row is None:
            raise LookupError(f"model {model_name!r} has no version {version}")
        return row.source
