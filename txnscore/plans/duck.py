"""Building blocks for the reference SQL (DuckDB dialect) that tests compare jobs with.

The SQL walks the node tables with a recursive query, independently of the
compiled Spark expression, so a mistake in either shows up as a difference.
"""

from __future__ import annotations

from txnscore.schema import TABLE_FEATURES

FEATURE_LIST = ", ".join(f'"{c}"' for c in TABLE_FEATURES)
FEATURES_AS_DOUBLE = ", ".join(f'CAST("{c}" AS DOUBLE) AS "{c}"' for c in TABLE_FEATURES)

# Version now in Production for each model, from the promotion log.
PRODUCTION_CTE = """
stage_now AS (
  SELECT model_name, version, arg_max(stage, changed_at) AS stage, max(changed_at) AS since
  FROM model_promotions GROUP BY model_name, version
),
production AS (SELECT version FROM stage_now WHERE model_name = 'fraud_detector' AND stage = 'Production')
"""


def scored_ctes(rows_cte: str, version_sql: str, model: str = "fraud_detector") -> str:
    """CTEs ending in ``scores(rk, prediction, score)`` for the rows of ``rows_cte``.

    ``rows_cte`` must define ``r(rk, <feature columns>)`` with a unique ``rk``.
    """
    return f"""
{rows_cte},
nodes AS (
  SELECT DISTINCT tree_id, tree_weight, node_id, feature, threshold, left_id, right_id, leaf_value
  FROM model_nodes WHERE model_name = '{model}' AND version = {version_sql}
),
fills AS (
  SELECT feature, any_value(fill_value) AS fill_value FROM model_fill_values
  WHERE model_name = '{model}' AND version = {version_sql} GROUP BY feature
),
longv AS (
  UNPIVOT (SELECT rk, {FEATURES_AS_DOUBLE} FROM r)
  ON {FEATURE_LIST} INTO NAME feature VALUE value
),
filled AS (
  SELECT k.rk, fl.feature,
         CASE WHEN lv.value IS NULL OR isnan(lv.value) THEN fl.fill_value ELSE lv.value END AS value
  FROM (SELECT rk FROM r) k CROSS JOIN fills fl
  LEFT JOIN longv lv ON lv.rk = k.rk AND lv.feature = fl.feature
),
walk(rk, tree_id, node_id, depth) AS (
  SELECT k.rk, t.tree_id, 0, 0 FROM (SELECT rk FROM r) k CROSS JOIN (SELECT DISTINCT tree_id FROM nodes) t
  UNION ALL
  SELECT w.rk, w.tree_id,
         CASE WHEN f.value <= n.threshold THEN n.left_id ELSE n.right_id END, w.depth + 1
  FROM walk w
  JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN filled f ON f.rk = w.rk AND f.feature = n.feature
  WHERE n.feature IS NOT NULL AND w.depth < 1000
),
leaves AS (
  SELECT w.rk, w.tree_id, n.tree_weight * n.leaf_value AS v
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.feature IS NULL
),
scores AS (
  -- a tree whose path ends at a missing node or value leaves the score NULL: not flagged
  SELECT k.rk,
         CASE WHEN count(l.tree_id) = (SELECT count(DISTINCT tree_id) FROM nodes)
               AND list_reduce(list(l.v ORDER BY l.tree_id), lambda a, b: a + b) > 0 THEN 1.0 ELSE 0.0 END AS prediction,
         list_reduce(list(l.v ORDER BY l.tree_id), lambda a, b: a + b) AS score
  FROM (SELECT rk FROM r) k LEFT JOIN leaves l ON l.rk = k.rk GROUP BY k.rk
)"""


def label_confusion_sql(version_sql: str, extra_cte: str = "") -> str:
    """CTEs ending in ``conf(side, label, prediction, rows)`` over every txn_labels row."""
    rows = f"""
lab AS (
  SELECT row_number() OVER () AS rk, l.transaction_id, l.fraud,
         CASE WHEN CAST(concat('0x', substr(md5(concat('123:', CAST(l.transaction_id AS VARCHAR))), 1, 8)) AS UBIGINT) % 100 < 25
              THEN 'testing' ELSE 'training' END AS side
  FROM txn_labels l
),
r AS (
  SELECT lab.rk, {", ".join(f'f."{c}"' for c in TABLE_FEATURES)}
  FROM lab LEFT JOIN txn_features f ON f.transaction_id = lab.transaction_id
)"""
    return f"""WITH RECURSIVE {extra_cte}{scored_ctes(rows, version_sql)},
grid AS (
  SELECT * FROM (VALUES ('training'), ('testing')) s(side),
                (VALUES (0), (1)) l(label), (VALUES (0), (1)) p(prediction)
),
counts AS (
  SELECT lab.side, lab.fraud AS label, CAST(s.prediction AS INTEGER) AS prediction, count(*) AS rows
  FROM lab JOIN scores s ON s.rk = lab.rk GROUP BY ALL
),
conf AS (
  SELECT g.side, g.label, g.prediction, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
  FROM grid g LEFT JOIN counts c USING (side, label, prediction)
),
per_class AS (
  SELECT side, cls AS class,
         sum(CASE WHEN label = cls AND prediction = cls THEN rows ELSE 0 END) AS tp,
         sum(CASE WHEN prediction = cls THEN rows ELSE 0 END) AS predicted,
         sum(CASE WHEN label = cls THEN rows ELSE 0 END) AS support,
         sum(rows) AS n
  FROM conf, (VALUES (0), (1)) c(cls) GROUP BY side, cls
),
pr AS (
  SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
            CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
  FROM per_class
),
prf AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM pr
)"""
