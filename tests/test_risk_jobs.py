"""Thresholds, probabilities, explanations, case files and profiles against SQL or plain versions."""

from __future__ import annotations

import bisect
import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from txnscore.functions.explain import explain_scores
from txnscore.functions.trees import Node, Tree, TreeEnsemble
from txnscore.operators import profile, risk
from txnscore.plans import risk_jobs as jobs

CASES = [(jobs.alert_threshold_choice, jobs.ALERT_THRESHOLD_CHOICE_SQL), (jobs.fraud_loss_cube, jobs.FRAUD_LOSS_CUBE_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sf01, sql)


def test_cheapest_threshold_equals_a_plain_search(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, *(i / 7 for i in range(60))]), int(rng.random() < 0.3)) for _ in range(700)]
    got = {r.threshold: r for r in risk.threshold_costs(spark.createDataFrame(rows, "score double, fraud int"), 9, 4).collect()}
    frauds = sum(f for _, f in rows)
    costs = {}
    for threshold in {s for s, _ in rows} | {None}:
        caught = [f for s, f in rows if None not in (s, threshold) and s >= threshold]
        costs[threshold] = (9 * (frauds - sum(caught)) + 4 * (len(caught) - sum(caught)), len(caught))
        assert (got[threshold].cost, got[threshold].flagged, got[threshold].caught) == (*costs[threshold], sum(caught))
    assert [t for t, r in got.items() if r.best] == [min(costs, key=costs.get)]
    empty = risk.threshold_costs(spark.createDataFrame([], "score double, fraud int")).collect()
    assert [(r.threshold, r.flagged, r.cost, r.recall, r.best) for r in empty] == [(None, 0, 0, 0.0, True)]


def test_running_totals_cross_partitions(spark):
    rows = spark.range(2000).select("id", (F.col("id") % 7).alias("n")).repartition(5)
    got = {r.id: r.n for r in risk.running_totals(rows, F.asc("id"), ["n"]).collect()}
    assert got == dict(enumerate(itertools.accumulate(i % 7 for i in range(2000))))


def test_probabilities_equal_pooled_outcomes(spark):
    rng = random.Random(6)
    known = [(float(s), int(rng.random() < s / 40)) for s in (rng.randrange(2, 30) for _ in range(300))]
    asked = [None, 0.0, 2.0, 3.5, 11.25, 29.0, 50.0]
    got = {r.score: r.probability for r in risk.fraud_probabilities(
        spark.createDataFrame(known, "score double, fraud int"), spark.createDataFrame([(s,) for s in asked], "score double")).collect()}
    # Neighbours whose shares fall are pooled until none do.
    blocks: list[list] = []
    for score, group in itertools.groupby(sorted(known), lambda r: r[0]):
        outcomes = [f for _, f in group]
        blocks.append([sum(outcomes), len(outcomes), [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            frauds, rows, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + frauds, blocks[-1][1] + rows, blocks[-1][2] + scores]
    points = [(s, f / n) for f, n, scores in blocks for s in scores]
    for score in asked[1:]:
        i = bisect.bisect([s for s, _ in points], score)
        (a, p), (b, q) = points[max(0, i - 1)], points[min(i, len(points) - 1)]
        assert got[score] == pytest.approx(p if a >= b or score <= a else p + (q - p) * (score - a) / (b - a))
    assert got[None] is None
    nothing = risk.fraud_probabilities(spark.createDataFrame([], "score double, fraud int"), spark.createDataFrame([(1.0,)], "score double"))
    assert nothing.first().probability is None


def test_case_files_list_the_most_suspicious(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([1, 1, 1, 2, None]), rng.choice([0.5, -0.5, 1.0, None]), rng.choice([None, float("nan"), 5.0, 7.125]))
            for i in range(200)] + [(900, 3, -1.0, 2.0)]
    queue = spark.createDataFrame(rows, "transaction_id bigint, merchant_id bigint, score double, Amount double").withColumn(
        "prediction", F.when(F.col("score") > 0, 1.0).otherwise(0.0))
    got = {r.merchant_id: r for r in risk.case_files(queue).collect()}
    assert set(got) == {1, 2, 3}
    worth = lambda a: a if a is not None and a == a else 0.0
    for merchant, found in got.items():
        own = sorted((r for r in rows if r[1] == merchant),
                     key=lambda r: (r[2] is None, -(r[2] or 0), not worth(r[3]), -worth(r[3]), r[0]))
        flagged = [r for r in own if (r[2] or 0) > 0]
        assert found.check_first == [r[0] for r in own[:10]]
        assert (found.open_transactions, found.flagged) == (len(own), len(flagged))
        assert found.flagged_amount == pytest.approx(sum(worth(r[3]) for r in flagged), abs=0.006)


def test_shares_equal_the_average_over_all_orders(spark):
    rng = random.Random(4)
    names = ["V1", "V2", "V3", "Amount"]

    def grow(nodes: dict, number: int, depth: int) -> None:
        if depth == 3:
            nodes[number] = Node(None, None, None, None, rng.choice([-1.0, 0.25, 2.0]))
            return
        nodes[number] = Node(rng.choice(names), rng.choice([-1.0, 0.0, 1.0]), 2 * number + 1, 2 * number + 2, None)
        grow(nodes, 2 * number + 1, depth + 1)
        grow(nodes, 2 * number + 2, depth + 1)

    trees = [Tree(i, 0.5 + i, {}) for i in range(4)]
    for tree in trees:
        grow(tree.nodes, 0, 0)
    fills = {n: rng.choice([-0.5, 0.5]) for n in names}
    model = TreeEnsemble("m", 1, trees, fills)
    rows = [(i, *(rng.choice([None, float("nan"), -2.0, -1.0, 0.2, 3.0]) for _ in names)) for i in range(25)]
    frame = spark.createDataFrame(rows, "id bigint, " + ", ".join(f"{n} double" for n in names))
    used = model.used_features()
    got = {(r.id, r.feature): r for r in explain_scores(frame, model).collect()}
    assert len(got) == len(rows) * len(used)

    def score(values: dict) -> float:
        total = 0.0
        for tree in trees:
            node = tree.nodes[0]
            while node.feature:
                node = tree.nodes[node.left if values[node.feature] <= node.threshold else node.right]
            total += tree.weight * node.leaf_value
        return total

    orders = list(itertools.permutations(used))
    for row in rows:
        own = {n: fills[n] if v is None or v != v else v for n, v in zip(names, row[1:], strict=True)}
        shares = dict.fromkeys(used, 0.0)
        for order in orders:
            now = dict(fills)
            for feature in order:
                before = score(now)
                now[feature] = own[feature]
                shares[feature] += (score(now) - before) / len(orders)
        for feature in used:
            found = got[row[0], feature]
            assert found.share == pytest.approx(shares[feature], abs=1e-6)
            assert (found.score, found.base_score) == pytest.approx((score(own), score(fills)), abs=1e-6)


def test_profiles_of_spans_stay_within_their_error(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(3), rng.choice([None, float("nan"), rng.gauss(0, 1), round(rng.gauss(0, 9))]), i % 50) for i in range(9000)]
    frame = spark.createDataFrame([(d, None if v is None else float(v), k, None) for d, v, k in rows] + [(None, 1.0, 1, None)],
                                  "day int, x double, key bigint, empty double")
    summaries = profile.daily_summaries(frame, "day", ["x", "key", "empty"], ("key",)).checkpoint()
    assert summaries.count() == 9
    got = {(r.first_day, r.last_day, r.column_name): r for r in profile.profile_spans(summaries).collect()}
    assert len(got) == 18
    for first, last in itertools.combinations_with_replacement(range(3), 2):
        values = sorted(v for d, v, _ in rows if first <= d <= last and v is not None and v == v)
        found = got[first, last, "x"]
        assert found.filled == len(values)
        assert found.distinct_values == pytest.approx(len(set(values)), rel=0.05)
        for q, share in ((found.p05, 0.05), (found.p50, 0.5), (found.p95, 0.95)):
            assert bisect.bisect_left(values, q) <= (share + 0.01) * len(values)
            assert bisect.bisect_right(values, q) >= (share - 0.01) * len(values)
        assert (got[first, last, "key"].distinct_values, got[first, last, "key"].p50) == (50, None)
        assert (got[first, last, "empty"].filled, got[first, last, "empty"].distinct_values, got[first, last, "empty"].p50) == (0, 0, None)
