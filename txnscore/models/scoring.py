"""Scoring rows and keys with a stored model version.

* :func:`score_features` adds a prediction to rows that carry their features;
  the ensemble is one JVM expression, so it runs inside generated code.
* :func:`score_keys` takes rows with keys only, looks the model's features up
  in the feature table (a left join, so a miss is scored from fill values
  alone) and records whether features were found.
* :func:`register_sql_function` makes the model callable from SQL.
* :func:`batch_udf` is the Arrow-batched alternative that loads the model
  once per task and scores batch by batch.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark import cloudpickle

import txnscore.functions.trees as trees_module
from txnscore.functions.trees import TreeEnsemble, predict_arrays
from txnscore.models.registry import production_version
from txnscore.schema import KEY

PREDICTION = "prediction"
FOUND = "features_found"


def load_version(nodes: DataFrame, fills: DataFrame, model_name: str, version: int) -> TreeEnsemble:
    return TreeEnsemble.from_tables(nodes, fills, model_name, version)


def load_production(nodes: DataFrame, fills: DataFrame, promotions: DataFrame,
                    model_name: str) -> TreeEnsemble:
    """The version whose latest promotion-log row is Production."""
    return load_version(nodes, fills, model_name, production_version(promotions, model_name))


def score_features(df: DataFrame, model: TreeEnsemble, out: str = PREDICTION) -> DataFrame:
    return df.withColumn(out, model.prediction())


def score_keys(keys: DataFrame, features: DataFrame, model: TreeEnsemble, key: str = KEY,
               keep_features: bool = False, out: str = PREDICTION, prediction: Column | None = None) -> DataFrame:
    """Score rows that carry keys: features by key (NULL on a miss), then the model.

    ``prediction`` replaces the model's own expression, for models too large for one.
    """
    names = [c for c in model.features if c in features.columns]
    right = features.select(key, *names).withColumn(FOUND, F.lit(True))
    joined = keys.join(right, key, "left").withColumn(FOUND, F.coalesce(F.col(FOUND), F.lit(False)))
    scored = joined.withColumn(out, model.prediction() if prediction is None else prediction)
    if keep_features:
        return scored
    return scored.drop(*names)


def register_sql_function(spark: SparkSession, model: TreeEnsemble, name: str = "detect_anomaly") -> str:
    """Register ``name(Time, V1..V28, Amount, merchant_id) -> DOUBLE`` for SQL."""
    spark.sql(model.function_ddl(name))
    return name


def batch_udf(spark: SparkSession, model: TreeEnsemble):
    """Iterator pandas UDF over the feature columns; the trees travel once per executor."""
    arrays = spark.sparkContext.broadcast(model.to_arrays())
    n_features = len(model.features)
    # Ship the evaluator with the function, so executors need not import this package.
    cloudpickle.register_pickle_by_value(trees_module)

    @F.pandas_udf("double")
    def predict_batches(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        trees = arrays.value
        for cols in batches:
            frame = pd.concat([c.astype("float64") for c in cols], axis=1)
            if frame.shape[1] != n_features:
                raise ValueError(f"expected {n_features} feature columns, got {frame.shape[1]}")
            yield pd.Series(predict_arrays(trees, frame.to_numpy(dtype="float64", na_value=float("nan"))))

    return predict_batches


def register_batch_udf(spark: SparkSession, model: TreeEnsemble, name: str) -> Column:
    """Register the batched function for SQL; returns it applied to the feature columns."""
    predict = batch_udf(spark, model)
    spark.udf.register(name, predict)
    return predict(*[F.col(f"`{c}`") for c in model.features])


def feature_args(model: TreeEnsemble) -> str:
    return ", ".join(f"`{c}`" for c in model.features)

