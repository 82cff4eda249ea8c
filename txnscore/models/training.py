"""Training the fraud classifier with MLlib, distributed end to end.

The pipeline is mode imputation (fitted on training rows only), feature
assembly in list order, and a boosted-tree binary classifier. Rows stay on the
executors throughout; only tree statistics and the fitted model reach the
driver. The training frame is persisted once because boosting passes over it
many times.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.schema import SPLIT_SEED

PREDICTION = "prediction"


@dataclass
class BoostingParams:
    """Boosting settings; 50 trees as the classifier has always used."""
    max_iter: int = 50
    max_depth: int = 4
    step_size: float = 0.3
    max_bins: int = 64
    seed: int = SPLIT_SEED
    subsampling_rate: float = 1.0


def build_pipeline(features: list[str], label: str, params: BoostingParams | None = None) -> Pipeline:
    params = params or BoostingParams()
    filled = [f"{c}__filled" for c in features]
    imputer = Imputer(strategy="mode", inputCols=list(features), outputCols=filled)
    assembler = VectorAssembler(inputCols=filled, outputCol="features_vec", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features_vec", labelCol=label, predictionCol=PREDICTION,
                        maxIter=params.max_iter, maxDepth=params.max_depth,
                        stepSize=params.step_size, maxBins=params.max_bins, seed=params.seed,
                        subsamplingRate=params.subsampling_rate)
    return Pipeline(stages=[imputer, assembler, gbt])


def as_double_features(df: DataFrame, features: list[str], label: str | None = None,
                       keep: list[str] | None = None) -> DataFrame:
    """Features cast to double (the imputer's input type); other named columns kept."""
    cols = [F.col(f"`{k}`") for k in (keep or []) if k not in features and k != label]
    cols += [F.col(f"`{c}`").cast("double").alias(c) for c in features]
    if label:
        cols.append(F.col(label).cast("double").alias(label))
    return df.select(*cols)


def fit(train: DataFrame, features: list[str], label: str,
        params: BoostingParams | None = None) -> PipelineModel:
    """Fit the pipeline on ``train`` (persisted for the boosting passes)."""
    data = as_double_features(train, features, label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return build_pipeline(features, label, params).fit(data)
    finally:
        data.unpersist()


def predict(model: PipelineModel, df: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``prediction`` (0.0 or 1.0)."""
    scored = model.transform(as_double_features(df, features, keep=keep))
    return scored.select(*[F.col(f"`{k}`") for k in keep], F.col(PREDICTION))
