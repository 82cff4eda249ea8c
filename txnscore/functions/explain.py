"""Why a transaction got its score: each feature's share, as a table function.

A share is the change of the score when the feature switches from its fill value to its own value, averaged over
all orders in which the features can switch. Trying the orders is not necessary:
a leaf counts in an order only after all features that lead to it with their own value alone have switched, and before
any that lead to it with the fill value alone. How often that happens follows from the numbers of both kinds.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark import cloudpickle

from txnscore.functions.trees import Tree, TreeEnsemble

SHARES = "feature string, value double, share double, score double, base_score double"


def leaf_paths(tree: Tree) -> list[tuple[float, dict[str, tuple[float, float]]]]:
    """Every leaf's weighted value, and for each feature on the way the bounds ``low < x <= high`` that lead there."""
    leaves, open_nodes = [], [(0, {})]
    while open_nodes:
        number, bounds = open_nodes.pop()
        node = tree.nodes[number]
        if node.feature is None:
            leaves.append((tree.weight * node.leaf_value, bounds))
            continue
        low, high = bounds.get(node.feature, (float("-inf"), float("inf")))
        open_nodes.append((node.left, {**bounds, node.feature: (low, min(high, node.threshold))}))
        open_nodes.append((node.right, {**bounds, node.feature: (max(low, node.threshold), high)}))
    return leaves


def feature_shares(leaves: list[tuple[float, dict]], values: dict[str, float], fills: dict[str, float]) -> tuple[dict[str, float], float]:
    """Each feature's share in the score of ``values``, and the score of ``fills``."""
    shares, base = dict.fromkeys(values, 0.0), 0.0
    for worth, bounds in leaves:
        own, fill = [], []
        for feature, (low, high) in bounds.items():
            by_value, by_fill = low < values[feature] <= high, low < fills[feature] <= high
            if by_value and not by_fill:
                own.append(feature)
            elif by_fill and not by_value:
                fill.append(feature)
            elif not by_value:
                break
        else:
            if not own:
                base += worth
            ways = comb(len(own) + len(fill), len(own))
            for feature in own:
                shares[feature] += worth / (ways * len(own))
            for feature in fill:
                shares[feature] -= worth / (ways * len(fill))
    return shares, base


def explain_scores(rows: DataFrame, model: TreeEnsemble) -> DataFrame:
    """``rows`` joined laterally with one row per feature that the model's trees name.

    Adds ``feature, value, share, score, base_score``; shares and ``base_score`` add up to ``score``. A missing
    value has share 0. Rows need the model's features as columns.
    """
    features = model.used_features()
    leaves = [leaf for tree in model.trees for leaf in leaf_paths(tree)]
    fills = {f: model.fill_values.get(f, float("nan")) for f in features}
    # Ship the evaluation with the function, so executors need not import this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    class ExplainScore:
        def eval(self, stored: list) -> Iterator[tuple]:
            values = {f: fills[f] if v is None or v != v else v for f, v in zip(features, stored, strict=True)}
            shares, base = feature_shares(leaves, values, fills)
            score = base + sum(shares.values())
            for feature, value in zip(features, stored, strict=True):
                yield feature, value, round(shares[feature], 6), round(score, 6), round(base, 6)

    explain = F.udtf(ExplainScore, returnType=SHARES)
    stored = F.array(*[F.col(f).cast("double") for f in features])
    return rows.withColumn("_stored", stored).lateralJoin(explain(F.col("_stored").outer())).drop("_stored")
