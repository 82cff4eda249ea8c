"""Reports on fraud, on model versions and on the live feed, for the teams that run the models.

Every job takes ``(spark, tables_dir)``. Transactions are counted down to one
row per merchant, term or version before small tables are joined to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnscore.functions.trees import TreeEnsemble
from txnscore.models import registry
from txnscore.models.scoring import PREDICTION, load_version, score_keys
from txnscore.models.versions import ModelRegistry
from txnscore.operators.activity import merchant_activity
from txnscore.operators.drift import feature_drift
from txnscore.operators.featurestore import FeatureStore
from txnscore.operators.ids import with_dense_id
from txnscore.plans import duck
from txnscore.plans.scoring_jobs import MODEL, PROMOTION_TIME
from txnscore.plans.tables import run_database, table
from txnscore.schema import FEATURE_COLUMNS, KEY, LABEL, MERCHANT_KEY, TABLE_FEATURES, landing_schema
from txnscore.session import new_run_dir
from txnscore.sources import records

MARKETPLACE = 100000


def _outcomes(labels: DataFrame) -> DataFrame:
    """One row per labelled transaction; repeated label rows are copies."""
    return labels.groupBy(KEY).agg(F.max(LABEL).alias(LABEL))


def _models(spark: SparkSession, tables_dir: str, versions: list[int]) -> dict[int, TreeEnsemble]:
    nodes, fills = table(spark, tables_dir, "model_nodes"), table(spark, tables_dir, "model_fill_values")
    return {v: load_version(nodes, fills, MODEL, v) for v in versions}


def _with_features(keys: DataFrame, features: DataFrame, models: dict[int, TreeEnsemble]) -> DataFrame:
    """``keys`` with the columns that any of the models splits on."""
    used = {c for m in models.values() for c in m.used_features()}
    return keys.join(features.select(KEY, *[c for c in TABLE_FEATURES if c in used]), KEY, "left")


# -------------------------------------------------------------------- merchants
def merchant_fraud_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual and flagged fraud per merchant category, the marketplace merchant apart."""
    version = registry.production_version(table(spark, tables_dir, "model_promotions"), MODEL)
    model = _models(spark, tables_dir, [version])[version]
    scored = score_keys(_outcomes(table(spark, tables_dir, "txn_labels")), table(spark, tables_dir, "txn_features"),
                        model, keep_features=True)
    merchants = scored.groupBy(MERCHANT_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("f"),
        F.count_if(F.col(PREDICTION) == 1.0).alias("p"))
    category = F.lower(F.trim("category"))
    named = (merchants.join(table(spark, tables_dir, "merchant_profiles").select(MERCHANT_KEY, "category"),
                            MERCHANT_KEY, "left")
             .withColumn("category", F.when(category != "", category).otherwise("missing"))
             .withColumn("is_marketplace", F.coalesce(F.col(MERCHANT_KEY) == MARKETPLACE, F.lit(False))))
    return (named.groupBy("category", "is_marketplace")
            .agg(F.sum("n").alias("transactions"), F.sum("f").alias("frauds"), F.sum("p").alias("flagged"))
            .withColumn("fraud_rate", F.col("frauds") / F.col("transactions"))
            .withColumn("flagged_rate", F.col("flagged") / F.col("transactions")))


MERCHANT_FRAUD_RATES_SQL = f"""WITH RECURSIVE {duck.PRODUCTION_CTE}, {duck.scored_ctes(
    '''lab AS (SELECT DISTINCT transaction_id, fraud FROM txn_labels),
r AS (SELECT l.transaction_id AS rk, l.fraud, f.* EXCLUDE (transaction_id)
      FROM lab l LEFT JOIN txn_features f ON f.transaction_id = l.transaction_id)''',
    '(SELECT version FROM production)')}
SELECT coalesce(nullif(lower(trim(m.category)), ''), 'missing') AS category,
       coalesce(r.merchant_id = {MARKETPLACE}, false) AS is_marketplace, count(*) AS transactions,
       count(*) FILTER (r.fraud = 1) AS frauds, count(*) FILTER (s.prediction = 1) AS flagged,
       count(*) FILTER (r.fraud = 1) / count(*) AS fraud_rate,
       count(*) FILTER (s.prediction = 1) / count(*) AS flagged_rate
FROM r JOIN scores s ON s.rk = r.rk LEFT JOIN merchant_profiles m ON m.merchant_id = r.merchant_id
GROUP BY 1, 2"""


def merchant_velocity_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A second feature table: the merchant's number and amount of transactions in the hour before each one."""
    activity = merchant_activity(table(spark, tables_dir, "txn_features"))
    store = FeatureStore(spark, run_database("txnscore_velocity"))
    store.create_table("merchant_velocity", KEY, activity.schema, "merchant activity in the hour before")
    store.write_table("merchant_velocity", activity)
    return store.read_table("merchant_velocity")


MERCHANT_VELOCITY_FEATURES_SQL = """
SELECT a.transaction_id,
       CASE WHEN a.merchant_id IS NOT NULL AND a."Time" IS NOT NULL AND NOT isnan(a."Time")
            THEN count(b.transaction_id) END AS merchant_txns_1h,
       CASE WHEN a.merchant_id IS NOT NULL AND a."Time" IS NOT NULL AND NOT isnan(a."Time")
            THEN round(coalesce(sum(CASE WHEN isnan(b."Amount") THEN 0 ELSE b."Amount" END), 0), 2)
       END AS merchant_amount_1h
FROM txn_features a LEFT JOIN txn_features b
  ON b.merchant_id = a.merchant_id AND b."Time" < a."Time" AND b."Time" >= a."Time" - 3600
GROUP BY a.transaction_id, a.merchant_id, a."Time" """


# --------------------------------------------------------------- model versions
def _terms(log: DataFrame) -> DataFrame:
    """Each stretch of time a version was in Production: version, started_at, ended_at (NULL while open)."""
    following = F.lead("changed_at").over(Window.partitionBy("version").orderBy("changed_at"))
    return (log.where(F.col("model_name") == MODEL).withColumn("ended_at", following)
            .where(F.col("stage") == registry.PRODUCTION)
            .select("version", F.col("changed_at").alias("started_at"), "ended_at"))


def production_term_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much fraud each version caught during each of its terms in Production.

    The promotion log is small, so its terms travel with every request, which then
    takes those that cover its time. Each version scores only requests of its terms.
    """
    terms = _terms(table(spark, tables_dir, "model_promotions"))
    models = _models(spark, tables_dir, [r.version for r in terms.select("version").distinct().collect()])
    every_term = terms.agg(F.collect_list(F.struct("version", "started_at", "ended_at")).alias("terms"))
    requests = (table(spark, tables_dir, "score_requests").select("request_id", KEY, "requested_at")
                .join(_outcomes(table(spark, tables_dir, "txn_labels")), KEY, "left"))

    def covers(term: Column) -> Column:
        return ((term["started_at"] <= F.col("requested_at"))
                & (term["ended_at"].isNull() | (F.col("requested_at") < term["ended_at"])))

    in_terms = (_with_features(requests, table(spark, tables_dir, "txn_features"), models)
                .withColumn("terms", every_term.scalar())
                .withColumn("term", F.explode(F.filter("terms", covers))))
    flagged = F.lit(False)
    for version, model in models.items():
        flagged = F.when(F.col("term.version") == version, model.prediction() == 1.0).otherwise(flagged)
    counts = (in_terms.select("term.version", "term.started_at", LABEL, flagged.alias("flag"))
              .groupBy("version", "started_at")
              .agg(F.count(F.lit(1)).alias("requests"), F.count(LABEL).alias("labelled"),
                   F.count_if(F.col(LABEL) == 1).alias("frauds"), F.count_if("flag").alias("flagged"),
                   F.count_if((F.col(LABEL) == 1) & F.col("flag")).alias("caught")))
    return (terms.join(counts, ["version", "started_at"], "left")
            .select("version", "started_at", "ended_at",
                    *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                      for c in ("requests", "labelled", "frauds", "flagged", "caught")]))


def _scores_by_version_sql(rows: str) -> str:
    """Predictions of versions 1 to 3 as (version, rk, prediction)."""
    return " UNION ALL ".join(
        f"SELECT {v} AS version, rk, prediction FROM (WITH RECURSIVE {duck.scored_ctes(rows, str(v))} SELECT * FROM scores)"
        for v in (1, 2, 3))


PRODUCTION_TERM_REPORT_SQL = f"""WITH sc AS ({_scores_by_version_sql(
    '''r AS (SELECT q.request_id AS rk, f.* EXCLUDE (transaction_id)
             FROM score_requests q LEFT JOIN txn_features f ON f.transaction_id = q.transaction_id)''')}),
steps AS (SELECT *, lead(changed_at) OVER (PARTITION BY version ORDER BY changed_at) AS ended_at
          FROM model_promotions WHERE model_name = 'fraud_detector'),
lab AS (SELECT DISTINCT transaction_id, fraud FROM txn_labels)
SELECT t.version, t.changed_at AS started_at, t.ended_at, count(q.request_id) AS requests, count(l.fraud) AS labelled,
       count(*) FILTER (l.fraud = 1) AS frauds, count(*) FILTER (sc.prediction = 1) AS flagged,
       count(*) FILTER (l.fraud = 1 AND sc.prediction = 1) AS caught
FROM steps t
LEFT JOIN score_requests q ON q.requested_at >= t.changed_at AND (t.ended_at IS NULL OR q.requested_at < t.ended_at)
LEFT JOIN sc ON sc.version = t.version AND sc.rk = q.request_id
LEFT JOIN lab l ON l.transaction_id = q.transaction_id
WHERE t.stage = 'Production' GROUP BY 1, 2, 3"""


def fraud_scores_by_version(labels: DataFrame, features: DataFrame, models: dict[int, TreeEnsemble]) -> DataFrame:
    """Precision, recall and F1 of the fraud class per version, over every label row, in one pass."""
    rows = labels.groupBy(KEY, LABEL).agg(F.count(F.lit(1)).alias("copies"))
    predictions = F.array(*[F.struct(F.lit(v).alias("version"), (m.prediction() == 1.0).alias("flag"))
                            for v, m in models.items()])
    scored = _with_features(rows, features, models).select(LABEL, "copies", F.explode(predictions).alias("p"))
    fraud, flag = F.col(LABEL) == 1, F.col("p.flag")

    def total(which: Column) -> Column:
        return F.sum(F.when(which, F.col("copies")).otherwise(0))

    def ratio(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    counts = scored.groupBy("p.version").agg(total(fraud & flag).alias("tp"), total(flag).alias("flagged"),
                                             total(fraud).alias("frauds"))
    tp, flagged, frauds = F.col("tp"), F.col("flagged"), F.col("frauds")
    return counts.select("version", ratio(tp, flagged).alias("precision"), ratio(tp, frauds).alias("recall"),
                         ratio(2 * tp, flagged + frauds).alias("f1"))


def promote_best_version(spark: SparkSession, tables_dir: str, registry_root: str | None = None) -> DataFrame:
    """Compare all versions on the labelled transactions and promote the one with the best F1.

    On a tie the version in Production stays, else the newest wins. The promotion
    log under ``registry_root`` starts as ``model_promotions``; running the job on
    it again changes no stage.
    """
    reg = ModelRegistry(spark, registry_root or new_run_dir(spark, "model-registry"))
    reg.adopt_promotions(table(spark, tables_dir, "model_promotions"))
    known = (table(spark, tables_dir, "model_nodes").where(F.col("model_name") == MODEL)
             .select("version").distinct().collect())
    results = fraud_scores_by_version(table(spark, tables_dir, "txn_labels"), table(spark, tables_dir, "txn_features"),
                                      _models(spark, tables_dir, [r.version for r in known])).collect()

    def stages() -> dict[int, str]:
        now = registry.current_stages(reg.promotions().where(F.col("model_name") == MODEL))
        return {r.version: r.stage for r in now.collect()}

    before = stages()
    best = max(results, key=lambda r: (r.f1, before.get(r.version) == registry.PRODUCTION, r.version))
    reg.transition(MODEL, best.version, at=PROMOTION_TIME)
    after = stages()
    return spark.createDataFrame(
        [(*r, before.get(r.version), after.get(r.version)) for r in results],
        "version int, precision double, recall double, f1 double, stage_before string, stage_after string")


PROMOTE_BEST_VERSION_SQL = f"""WITH sc AS ({_scores_by_version_sql(
    '''lab AS (SELECT row_number() OVER (ORDER BY transaction_id, labeled_at, fraud) AS rk, transaction_id FROM txn_labels),
r AS (SELECT l.rk, f.* EXCLUDE (transaction_id)
      FROM lab l LEFT JOIN txn_features f ON f.transaction_id = l.transaction_id)''')}),
lab AS (SELECT row_number() OVER (ORDER BY transaction_id, labeled_at, fraud) AS rk, fraud FROM txn_labels),
c AS (SELECT version, count(*) FILTER (fraud = 1 AND prediction = 1) AS tp, count(*) FILTER (prediction = 1) AS flagged,
             count(*) FILTER (fraud = 1) AS frauds FROM sc JOIN lab USING (rk) GROUP BY version),
m AS (SELECT version, coalesce(tp / nullif(flagged, 0), 0) AS precision, coalesce(tp / nullif(frauds, 0), 0) AS recall,
             coalesce(2 * tp / nullif(flagged + frauds, 0), 0) AS f1 FROM c),
{duck.PRODUCTION_CTE.strip()},
ranked AS (SELECT m.*, s.stage, row_number() OVER (
             ORDER BY f1 DESC, coalesce(s.stage = 'Production', false) DESC, m.version DESC) AS place
           FROM m LEFT JOIN stage_now s ON s.version = m.version AND s.model_name = 'fraud_detector')
SELECT CAST(version AS INTEGER) AS version, precision, recall, f1, stage AS stage_before,
       CASE WHEN place = 1 THEN 'Production' WHEN stage = 'Production' THEN 'Archived' ELSE stage END AS stage_after
FROM ranked"""


# ------------------------------------------------------------------- live feed
def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the live feed has moved from the stored history, per feature."""
    lines = table(spark, tables_dir, "landing_json_lines").select("line").distinct()
    live = records.parse_records(lines, landing_schema()).where(F.col(KEY).isNotNull())
    return feature_drift(table(spark, tables_dir, "txn_features"), live, FEATURE_COLUMNS)


def review_queue(features: DataFrame, labels: DataFrame, merchants: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Transactions without a known outcome, the most suspicious first, with merchant details.

    ``position`` runs from 1: higher score, then higher amount (missing ones last),
    then smaller key. The sorted queue is stored, and its rows are numbered in file
    order, so no task has to hold it whole.
    """
    amount = F.nanvl("Amount", F.lit(None).cast("double"))
    queue = (features.join(labels.select(KEY).distinct(), KEY, "left_anti")
             .select(KEY, F.round(model.score(), 6).alias("score"), model.prediction().alias(PREDICTION),
                     "Amount", MERCHANT_KEY)
             .join(merchants.select(MERCHANT_KEY, "merchant_name", "category"), MERCHANT_KEY, "left")
             .orderBy(F.desc_nulls_last("score"), amount.desc_nulls_last(), KEY))
    spark = features.sparkSession
    folder = new_run_dir(spark, "review-queue")
    queue.write.parquet(folder)
    return (with_dense_id(spark.read.parquet(folder), "position").withColumn("position", F.col("position") + 1)
            .select("position", KEY, "score", PREDICTION, "Amount", MERCHANT_KEY, "merchant_name", "category"))
