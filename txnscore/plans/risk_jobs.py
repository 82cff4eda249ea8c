"""Jobs that turn model scores into decisions: thresholds, probabilities, explanations and losses.

Every job takes ``(spark, tables_dir)``; the others take the feature table that a stream keeps current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscore.functions.explain import explain_scores
from txnscore.functions.trees import TreeEnsemble
from txnscore.models.scoring import PREDICTION, load_production
from txnscore.operators import profile, risk
from txnscore.plans import duck
from txnscore.plans.scoring_jobs import MODEL
from txnscore.plans.tables import table
from txnscore.schema import KEY, LABEL, MERCHANT_KEY, TABLE_FEATURES
from txnscore.session import new_run_dir

ATTRIBUTES = ["category", "country", "card_present"]
MISSED_COST, ALARM_COST = 100, 5


def _production_model(spark: SparkSession, tables_dir: str) -> TreeEnsemble:
    return load_production(*[table(spark, tables_dir, t) for t in ("model_nodes", "model_fill_values", "model_promotions")], MODEL)


def _outcomes(labels: DataFrame) -> DataFrame:
    """One row per labelled transaction; repeated label rows are copies."""
    return labels.groupBy(KEY).agg(F.max(LABEL).alias(LABEL))


def rounded_score(model: TreeEnsemble):
    return F.round(model.score(), 6).alias("score")


def alert_threshold_choice(spark: SparkSession, tables_dir: str, missed_cost: int = MISSED_COST, alarm_cost: int = ALARM_COST) -> DataFrame:
    """What alerts from each score on would have caught and cost among the labelled transactions."""
    model = _production_model(spark, tables_dir)
    features = table(spark, tables_dir, "txn_features").select(KEY, *model.used_features())
    scored = _outcomes(table(spark, tables_dir, "txn_labels")).join(features, KEY, "left").select(LABEL, rounded_score(model))
    return risk.threshold_costs(scored, missed_cost, alarm_cost)


ALERT_THRESHOLD_CHOICE_SQL = f"""WITH RECURSIVE {duck.PRODUCTION_CTE}, {duck.scored_ctes(
    '''lab AS (SELECT DISTINCT transaction_id, fraud FROM txn_labels),
r AS (SELECT l.transaction_id AS rk, l.fraud, f.* EXCLUDE (transaction_id)
      FROM lab l LEFT JOIN txn_features f ON f.transaction_id = l.transaction_id)''',
    '(SELECT version FROM production)')},
known AS (SELECT round(s.score, 6) AS score, r.fraud FROM r JOIN scores s ON s.rk = r.rk),
steps AS (SELECT t.score AS threshold, count(k.score) AS flagged, count(*) FILTER (k.fraud = 1) AS caught
          FROM (SELECT DISTINCT score FROM known UNION ALL SELECT NULL) t LEFT JOIN known k ON k.score >= t.score GROUP BY t.score),
priced AS (SELECT *, CASE WHEN flagged = 0 THEN 0.0 ELSE caught / flagged END AS precision,
                  coalesce(caught / nullif((SELECT count(*) FROM known WHERE fraud = 1), 0), 0.0) AS recall,
                  {MISSED_COST} * ((SELECT count(*) FROM known WHERE fraud = 1) - caught) + {ALARM_COST} * (flagged - caught) AS cost
           FROM steps)
SELECT threshold, flagged, caught, precision, recall, cost, row_number() OVER (ORDER BY cost, flagged) = 1 AS best FROM priced"""


def fraud_loss_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud and its losses by merchant category, country and card presence, with all subtotals."""
    features = table(spark, tables_dir, "txn_features").select(KEY, "Amount", MERCHANT_KEY)
    outcomes = _outcomes(table(spark, tables_dir, "txn_labels")).join(features, KEY, "left")
    return risk.loss_cube(outcomes, table(spark, tables_dir, "merchant_profiles"), ATTRIBUTES)


FRAUD_LOSS_CUBE_SQL = """
WITH lab AS (SELECT DISTINCT transaction_id, fraud FROM txn_labels),
named AS (
  SELECT l.fraud, CASE WHEN isnan(f."Amount") THEN 0 ELSE coalesce(f."Amount", 0) END AS amount,
         coalesce(nullif(lower(trim(m.category)), ''), 'missing') AS category,
         coalesce(nullif(lower(trim(m.country)), ''), 'missing') AS country,
         coalesce(nullif(lower(trim(m.card_present)), ''), 'missing') AS card_present
  FROM lab l LEFT JOIN txn_features f ON f.transaction_id = l.transaction_id
  LEFT JOIN merchant_profiles m ON m.merchant_id = f.merchant_id)
SELECT category, country, card_present, count(*) AS transactions, count(*) FILTER (fraud = 1) AS frauds,
       round(sum(amount), 2) AS amount, round(coalesce(sum(amount) FILTER (fraud = 1), 0), 2) AS fraud_amount
FROM named GROUP BY CUBE (category, country, card_present)"""


def explain_flagged_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each feature contributed to the score of every flagged transaction."""
    model = _production_model(spark, tables_dir)
    flagged = table(spark, tables_dir, "txn_features").where(model.prediction() == 1.0)
    return explain_scores(flagged.select(KEY, *model.used_features()), model).select(
        KEY, "feature", "value", "share", "score", "base_score")


def feature_profile_by_day(spark: SparkSession, tables_dir: str, summary_dir: str | None = None) -> DataFrame:
    """Profiles of every column for all spans of days, from summaries that are stored once per day."""
    day = F.when(~F.isnan("Time"), F.floor(F.col("Time") / 86400).cast("int"))
    folder = summary_dir or new_run_dir(spark, "daily-profiles")
    rows = table(spark, tables_dir, "card_txn_raw").withColumn("day", day)
    profile.daily_summaries(rows, "day", TABLE_FEATURES, (MERCHANT_KEY,)).write.parquet(folder)
    return profile.profile_spans(spark.read.parquet(folder))


def open_transactions(features: DataFrame, labels: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Scored transactions whose outcome is not known yet."""
    return features.join(labels.select(KEY).distinct(), KEY, "left_anti").select(
        KEY, rounded_score(model), model.prediction().alias(PREDICTION), "Amount", MERCHANT_KEY)


def expected_losses(features: DataFrame, labels: DataFrame, model: TreeEnsemble) -> DataFrame:
    """The fraud probability of every open transaction, learned from the known ones, and the loss to expect."""
    known = features.select(KEY, rounded_score(model)).join(_outcomes(labels), KEY)
    scored = risk.fraud_probabilities(known, open_transactions(features, labels, model))
    return scored.select(KEY, "score", "probability", (F.col("probability") * risk.amount_or_zero()).alias("expected_loss"))
