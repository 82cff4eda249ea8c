"""A fitted model saved together with the lookups of its training set.

Callers of a packaged model pass keys only: the package knows which feature
table to read, by which key and which features, looks them up (a left join,
so a missing key is scored from fill values) and applies the model.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore import fs
from txnscore.models.training import predict
from txnscore.operators.featurestore import FeatureLookup, lookups_from_json, lookups_to_json
from txnscore.operators.lookup import apply_lookups

MODEL_DIR = "model"
SPEC_FILE = "package.json"


@dataclass
class ModelPackage:
    model: PipelineModel
    lookups: list[FeatureLookup]
    features: list[str]
    label: str

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and, beside it, its lookups and feature order as JSON."""
        self.model.write().overwrite().save(f"{path.rstrip('/')}/{MODEL_DIR}")
        spec = {"lookups": json.loads(lookups_to_json(self.lookups)),
                "features": self.features, "label": self.label}
        fs.write_text(spark, f"{path.rstrip('/')}/{SPEC_FILE}", json.dumps(spec, indent=1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ModelPackage":
        spec = json.loads(fs.read_text(spark, f"{path.rstrip('/')}/{SPEC_FILE}"))
        model = PipelineModel.load(f"{path.rstrip('/')}/{MODEL_DIR}")
        return cls(model, lookups_from_json(json.dumps(spec["lookups"])), spec["features"], spec["label"])

    def score_keys(self, keys: DataFrame, reader: Callable[[FeatureLookup], DataFrame],
                   keep: list[str] | None = None) -> DataFrame:
        """Look the features up by key and predict; ``keep`` columns pass through."""
        keep = list(keep or keys.columns)
        present = set(keys.columns)
        base = keys.select(*[F.col(f"`{c}`") for c in keys.columns if c not in self.features or c in keep])
        looked = apply_lookups(base, self.lookups, reader)
        missing = [c for c in self.features if c not in looked.columns and c not in present]
        if missing:
            raise ValueError(f"lookups do not provide features {missing}")
        return predict(self.model, looked, self.features, keep)

