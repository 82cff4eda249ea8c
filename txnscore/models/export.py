"""A fitted boosted-tree pipeline in the form of the stored model tables.

Scoring jobs read model versions as rows: one per tree node, and one per
feature with its fill value. This turns a model fitted by
:mod:`txnscore.models.training` into such rows, so it can be promoted and
scored like any other version. A model's size is bounded by its trees, not by
the data, so its rows are built on the driver.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

NODE_SCHEMA = ("model_name string, version int, tree_id int, tree_weight double, node_id int, feature string, "
               "threshold double, left_id int, right_id int, leaf_value double")
FILL_SCHEMA = "model_name string, version int, feature string, fill_value double"


def _tree_rows(root, features: list[str]) -> list[tuple]:
    """(node_id, feature, threshold, left_id, right_id, leaf_value) of every node, the root being 0."""
    rows, waiting, last = [], [(0, root)], 0
    while waiting:
        node_id, node = waiting.pop()
        if node.subtreeDepth() == 0:
            rows.append((node_id, None, None, None, None, float(node.prediction())))
            continue
        left, right, last = last + 1, last + 2, last + 2
        split = node.split()
        rows.append((node_id, features[split.featureIndex()], float(split.threshold()), left, right, None))
        waiting += [(left, node.leftChild()), (right, node.rightChild())]
    return rows


def model_tables(spark: SparkSession, fitted: PipelineModel, features: list[str], model_name: str,
                 version: int) -> tuple[DataFrame, DataFrame]:
    """Node rows and fill-value rows of a fitted pipeline whose inputs were ``features``."""
    imputer, _, boosted = fitted.stages
    nodes = [(model_name, version, tree_id, float(weight), *row)
             for tree_id, (tree, weight) in enumerate(zip(boosted.trees, boosted.treeWeights))
             for row in _tree_rows(tree._java_obj.rootNode(), features)]
    surrogates = imputer.surrogateDF.first().asDict()
    fills = [(model_name, version, name, float(surrogates[name])) for name in features]
    return spark.createDataFrame(nodes, NODE_SCHEMA), spark.createDataFrame(fills, FILL_SCHEMA)
