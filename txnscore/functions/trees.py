"""Boosted-tree ensembles stored as rows, turned into Spark expressions.

A model version is a set of rows, one per tree node: an inner node names a
feature and a threshold and goes left when the value is ``<=`` the threshold;
a leaf carries a value. The score of a row is the sum over trees of
``tree_weight * leaf_value``; the prediction is 1.0 when the score is above
0. Missing inputs (NULL or NaN) first take the version's fill values.

The ensemble is compiled into one SQL ``CASE`` expression per tree, so scoring
runs inside whole-stage code generation with no Python on the hot path. The
same text backs a SQL function (``CREATE TEMPORARY FUNCTION ... RETURN``) and
the DataFrame path, so both give identical values. ``to_arrays`` exports the
same trees as NumPy arrays for the batch-iterator UDF.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.schema import TABLE_FEATURES

NULL_DOUBLE = "CAST(NULL AS DOUBLE)"


@dataclass
class Node:
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    leaf_value: float | None


@dataclass
class Tree:
    tree_id: int
    weight: float
    nodes: dict[int, Node]


@dataclass
class TreeEnsemble:
    model_name: str
    version: int
    trees: list[Tree]
    fill_values: dict[str, float]
    features: list[str] = field(default_factory=lambda: list(TABLE_FEATURES))

    # ----------------------------------------------------------------- loading
    @classmethod
    def from_tables(cls, nodes: DataFrame, fills: DataFrame, model_name: str, version: int,
                    features: list[str] | None = None) -> "TreeEnsemble":
        """Load one version from the node and fill-value tables.

        Only the rows of that version are collected: one model, which every
        scoring task holds too. Copies of a node row collapse to one.
        """
        sel = (nodes.where((F.col("model_name") == model_name) & (F.col("version") == version))
               .select("tree_id", "tree_weight", "node_id", "feature", "threshold",
                       "left_id", "right_id", "leaf_value")
               .dropDuplicates(["tree_id", "node_id"]))
        rows = sel.collect()
        if not rows:
            raise ValueError(f"model {model_name!r} has no version {version}")
        trees: dict[int, Tree] = {}
        for r in rows:
            t = trees.setdefault(r.tree_id, Tree(r.tree_id, float(r.tree_weight), {}))
            t.nodes[r.node_id] = Node(r.feature, r.threshold, r.left_id, r.right_id, r.leaf_value)
        fill_rows = (fills.where((F.col("model_name") == model_name) & (F.col("version") == version))
                     .select("feature", "fill_value").dropDuplicates(["feature"]).collect())
        fill_values = {r.feature: float(r.fill_value) for r in fill_rows}
        ens = cls(model_name, int(version), [trees[k] for k in sorted(trees)], fill_values,
                  list(features or TABLE_FEATURES))
        ens.validate()
        return ens

    def validate(self) -> None:
        """Reject split features the model's inputs lack.

        Gaps in a tree (a missing child, a leaf without a value) are not
        errors: a path ending there gives the tree no value, so the score is
        NULL and the row is not flagged.
        """
        for t in self.trees:
            for nid, nd in t.nodes.items():
                if nd.feature is not None and nd.feature not in self.features:
                    raise ValueError(f"tree {t.tree_id} node {nid} splits on unknown feature {nd.feature!r}")

    # ------------------------------------------------------------- SQL text
    @staticmethod
    def _lit(x: float) -> str:
        if math.isnan(x):
            return "CAST('NaN' AS DOUBLE)"
        if math.isinf(x):
            return "CAST('Infinity' AS DOUBLE)" if x > 0 else "CAST('-Infinity' AS DOUBLE)"
        return f"{float(x)!r}D"

    def filled_sql(self, feature: str, ref: str | None = None) -> str:
        """SQL for one input with its fill value applied to NULL and NaN."""
        v = f"CAST({ref or '`' + feature + '`'} AS DOUBLE)"
        if feature not in self.fill_values:
            return v
        fill = self._lit(self.fill_values[feature])
        return f"(CASE WHEN {v} IS NULL OR isnan({v}) THEN {fill} ELSE {v} END)"

    def _tree_sql(self, tree: Tree, node_id: int | None, refs: dict[str, str], depth: int = 0) -> str:
        nd = tree.nodes.get(node_id) if node_id is not None else None
        if nd is None or depth > len(tree.nodes):
            return NULL_DOUBLE
        if nd.feature is None:
            return NULL_DOUBLE if nd.leaf_value is None else self._lit(tree.weight * float(nd.leaf_value))
        threshold = NULL_DOUBLE if nd.threshold is None else self._lit(float(nd.threshold))
        return (f"(CASE WHEN {refs[nd.feature]} <= {threshold} "
                f"THEN {self._tree_sql(tree, nd.left, refs, depth + 1)} "
                f"ELSE {self._tree_sql(tree, nd.right, refs, depth + 1)} END)")

    def used_features(self) -> list[str]:
        used = {nd.feature for t in self.trees for nd in t.nodes.values() if nd.feature}
        return [f for f in self.features if f in used] + sorted(used - set(self.features))

    def score_sql(self, refs: dict[str, str] | None = None) -> str:
        """SQL expression of the weighted leaf sum, trees added in id order."""
        refs = refs or {}
        filled = {f: self.filled_sql(f, refs.get(f)) for f in self.used_features()}
        parts = [self._tree_sql(t, 0, filled) for t in self.trees]
        if not parts:
            return "0.0D"
        expr = parts[0]
        for p in parts[1:]:
            expr = f"({expr} + {p})"
        return expr

    def prediction_sql(self, refs: dict[str, str] | None = None) -> str:
        return f"(CASE WHEN {self.score_sql(refs)} > 0.0D THEN 1.0D ELSE 0.0D END)"

    def prediction(self) -> Column:
        """Prediction column over a DataFrame that carries the feature columns."""
        return F.expr(self.prediction_sql())

    def score(self) -> Column:
        return F.expr(self.score_sql())

    # ----------------------------------------------------------- SQL function
    def function_ddl(self, name: str) -> str:
        """DDL of a temporary SQL function taking the features in order."""
        params = ", ".join(f"`{f}` DOUBLE" for f in self.features)
        refs = {f: f"`{f}`" for f in self.features}
        return (f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) "
                f"RETURNS DOUBLE RETURN {self.prediction_sql(refs)}")

    # --------------------------------------------------------------- arrays
    def to_arrays(self) -> dict:
        """Flat NumPy form: per tree, node arrays indexed by node id."""
        index = {f: i for i, f in enumerate(self.features)}
        out = []
        for t in self.trees:
            # one slot per node id, plus a last "dead" slot (NaN value) for
            # missing nodes; a missing root sends every row there
            dead = max(max(t.nodes, default=0), 0) + 1
            size = dead + 1
            feat = np.full(size, -1, dtype=np.int64)
            thr = np.full(size, np.nan)
            left = np.full(size, dead, dtype=np.int64)
            right = np.full(size, dead, dtype=np.int64)
            val = np.full(size, np.nan)
            for nid, nd in t.nodes.items():
                if nid < 0:
                    continue
                if nd.feature is None:
                    val[nid] = np.nan if nd.leaf_value is None else t.weight * float(nd.leaf_value)
                else:
                    feat[nid] = index[nd.feature]
                    thr[nid] = np.nan if nd.threshold is None else float(nd.threshold)
                    left[nid] = nd.left if nd.left in t.nodes and nd.left >= 0 else dead
                    right[nid] = nd.right if nd.right in t.nodes and nd.right >= 0 else dead
            root = 0 if 0 in t.nodes else dead
            out.append((feat, thr, left, right, val, root))
        fills = np.array([self.fill_values.get(f, np.nan) for f in self.features])
        has_fill = np.array([f in self.fill_values for f in self.features])
        return {"trees": out, "fills": fills, "has_fill": has_fill}


def predict_arrays(arrays: dict, x: np.ndarray) -> np.ndarray:
    """Score a row-major float matrix with the arrays of ``to_arrays``."""
    x = np.array(x, dtype=np.float64, copy=True)
    miss = np.isnan(x) & arrays["has_fill"][None, :]
    if miss.any():
        x[miss] = np.broadcast_to(arrays["fills"], x.shape)[miss]
    n = x.shape[0]
    rows = np.arange(n)
    score = np.zeros(n)
    for feat, thr, left, right, val, root in arrays["trees"]:
        idx = np.full(n, root, dtype=np.int64)
        active = feat[idx] >= 0
        for _ in range(len(feat)):
            if not active.any():
                break
            f = feat[idx[active]]
            go_left = x[rows[active], f] <= thr[idx[active]]
            nxt = np.where(go_left, left[idx[active]], right[idx[active]])
            idx[active] = nxt
            active = feat[idx] >= 0
        score = score + np.where(active, np.nan, val[idx])
    return np.where(score > 0.0, 1.0, 0.0)
