"""Event-time streams against plain replays of small made-up events, with restarts in between."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from txnscore.functions.trees import Node, Tree, TreeEnsemble
from txnscore.streaming import events

START = dt.datetime(2026, 3, 2)
# Flags amounts above 100.
MODEL = TreeEnsemble("m", 1, [Tree(0, 1.0, {0: Node("Amount", 100.0, 1, 2, None), 1: Node(None, None, None, None, -1.0),
                                            2: Node(None, None, None, None, 1.0)})], {"Amount": 0.0})


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def test_activity_windows_with_late_and_repeated_lines(spark, scratch_dir):
    rng = random.Random(2)
    base, files, newest = f"{scratch_dir}/activity", [], 0.0
    expected: dict = defaultdict(lambda: [0, 0.0])
    seen: set[str] = set()
    for number in range(5):
        lines = []
        for i in range(40):
            time = max(0, number * 9000 + rng.randrange(-25000, 5000))
            lines.append(json.dumps({"transaction_id": number * 100 + i, "merchant_id": rng.choice([1, 1, 2, None]), "Time": time,
                                     "Amount": rng.choice([None, 1.25, 7.5])}))
        # One record is far too late, some lines come again, some are no records.
        lines += [json.dumps({"transaction_id": 9, "merchant_id": 3, "Time": 0})] * (number == 4)
        lines += [*(rng.choice(files[-1]) for _ in range(5) if files), "{torn", json.dumps({"merchant_id": 1, "Time": 5})]
        files.append(lines)
        for line in lines:
            record = json.loads(line) if line != "{torn" else {}
            time, merchant = record.get("Time"), record.get("merchant_id")
            if line in seen or merchant is None or "transaction_id" not in record or newest >= time + 21600:
                continue
            seen.add(line)
            for start in (time // 1800 * 1800, time // 1800 * 1800 - 1800):
                expected[merchant, at(start)][0] += 1
                expected[merchant, at(start)][1] += record.get("Amount") or 0
        newest = max(newest, *(json.loads(x)["Time"] for x in lines if "transaction_id" in x and json.loads(x)["merchant_id"]))
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("append").text(f"{base}/landing")
        # Each call restarts the stream from its checkpoint.
        got = events.stream_merchant_activity(spark, f"{base}/landing", f"{base}/out", f"{base}/ck")
    rows = {(r.merchant_id, r.window_start): [r.transactions, r.amount] for r in got.collect()}
    assert rows == {k: [n, pytest.approx(a)] for k, (n, a) in expected.items()}
    assert not any(merchant == 3 for merchant, _ in rows)


def test_outcomes_join_within_their_range(spark, scratch_dir):
    base, hour = f"{scratch_dir}/outcomes", 3600
    features = spark.createDataFrame([(1, 500.0), (2, 5.0), (3, 500.0)], "transaction_id bigint, Amount double")
    requests = [(10, 1, 0), (11, 1, 50 * hour), (12, 2, 1 * hour), (13, 3, 2 * hour), (14, 4, 60 * hour), (15, 2, 200 * hour)]
    # Labels before a request, exactly at the end of its range, repeated, just too late, and none.
    labels = [(1, 1, 70 * hour), (1, 1, 70 * hour), (2, 1, 73 * hour), (3, 0, 74 * hour + 1), (4, 0, 59 * hour)]
    request_schema, label_schema = "request_id bigint, transaction_id bigint, requested_at timestamp", "transaction_id bigint, fraud int, labeled_at timestamp"

    def run() -> dict:
        streams = (spark.readStream.schema(request_schema).parquet(f"{base}/requests"),
                   spark.readStream.schema(label_schema).parquet(f"{base}/labels"))
        rows = events.stream_outcomes(spark, *streams, features, MODEL, f"{base}/out", f"{base}/ck").collect()
        assert len(rows) == len({r.request_id for r in rows})
        return {r.request_id: (r.prediction, r.fraud, r.labeled_at, r.correct) for r in rows}

    for low, high in ((-1, 40), (40, 72), (72, 300)):
        for name, rows, schema in (("requests", requests, request_schema), ("labels", labels, label_schema)):
            part = [(*r[:2], at(r[2])) for r in rows if low * hour < r[2] <= high * hour]
            spark.createDataFrame(part, schema).write.mode("append").parquet(f"{base}/{name}")
        early = run()
        # An outcome is delivered as soon as it is there; open requests are not.
        assert (10 in early) == (high >= 72) and 15 not in early
    # Nothing more will come: both streams tell that time has passed.
    end = at(400 * hour)
    spark.createDataFrame([(None, None, end)], request_schema).write.mode("append").parquet(f"{base}/requests")
    spark.createDataFrame([(None, None, end)], label_schema).write.mode("append").parquet(f"{base}/labels")
    assert run() == {
        10: (1.0, 1, at(70 * hour), True), 11: (1.0, 1, at(70 * hour), True), 12: (0.0, 1, at(73 * hour), False),
        13: (1.0, None, None, None), 14: (0.0, None, None, None), 15: (0.0, None, None, None)}


def plain_incidents(rows: set[tuple]) -> set[tuple]:
    found = []
    for merchant, time, amount in sorted((m, t, a) for m, t, a in rows if m is not None and a > 100):
        if found and found[-1][0] == merchant and time - found[-1][2] <= 21600:
            found[-1][2:] = [time, found[-1][3] + 1, found[-1][4] + amount]
        else:
            found.append([merchant, time, time, 1, amount])
    return {(m, at(a), at(b), n, round(s, 2), n >= 3) for m, a, b, n, s in found}


def test_incidents_do_not_depend_on_order_or_batches(spark, scratch_dir):
    rng = random.Random(8)
    rows = [(rng.choice([1, 1, 1, 2, None]), float(rng.randrange(0, 60) * 1800), rng.choice([5.0, 101.5, 230.25])) for _ in range(90)]
    rows += [(3, 0.0, 200.0), (3, 21600.0, 200.0), (3, 43201.0, 200.0), (3, 43201.0, 200.0)]
    schema = "merchant_id bigint, Time double, Amount double"
    for order in range(2):
        rng.shuffle(rows)
        base = f"{scratch_dir}/incidents{order}"
        for start in range(0, len(rows), 40):
            spark.createDataFrame(rows[start:start + 40], schema).write.mode("append").parquet(f"{base}/in")
            got = events.stream_incidents(spark, spark.readStream.schema(schema).parquet(f"{base}/in"), MODEL, f"{base}/out", f"{base}/ck")
            assert {tuple(r) for r in got.collect()} == plain_incidents(set(rows[:start + 40]))


def test_flagged_rows_without_an_amount_count_as_zero(spark, scratch_dir):
    schema = "merchant_id bigint, Time double, V1 double, Amount double"
    rows = [(1, 0.0, 500.0, None), (1, 60.0, 500.0, 2.5), (1, 120.0, 500.0, float("nan")), (2, 0.0, 500.0, None), (2, 60.0, 5.0, 1.0)]
    # Flags V1 above 100, whatever the amount is.
    model = TreeEnsemble("m", 1, [Tree(0, 1.0, MODEL.trees[0].nodes | {0: Node("V1", 100.0, 1, 2, None)})], {"V1": 0.0})
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/in")
    stream = spark.readStream.schema(schema).parquet(f"{scratch_dir}/in")
    got = events.stream_incidents(spark, stream, model, f"{scratch_dir}/out", f"{scratch_dir}/ck")
    assert {tuple(r) for r in got.collect()} == {(1, at(0), at(120), 3, 2.5, True), (2, at(0), at(0), 1, 0.0, False)}
