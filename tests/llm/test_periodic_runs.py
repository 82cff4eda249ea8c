"""Periodic runs against a plain search over every period."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from txnscore.llm import periodic_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(24, 3 * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, e - s, p) for (s, e), p in found.items())


def test_runs_equal_a_plain_search():
    rng = random.Random(9)
    for _ in range(500):
        letters = rng.choice([1, 2, 2, 3, 30])
        some = lambda n: [rng.randrange(letters) for _ in range(n)]
        words: list[int] = []
        for _ in range(rng.randrange(1, 7)):
            part = some(rng.randrange(1, 40))
            words += part * rng.choice([1, 1, 2, 3, 4, 9]) + part[:rng.randrange(len(part) + 1)]
        assert [tuple(r) for r in periodic_runs.find_runs(np.array(words)).tolist()] == plain_runs(words), words


def test_runs_inside_runs():
    # Made up: (a^9 b)^4 has four short runs inside a long one; Fibonacci words have no third powers of length 24 but many repeats.
    words = (["a"] * 30 + ["b"]) * 4
    ids = np.array([ord(w) for w in words])
    assert [tuple(r) for r in periodic_runs.find_runs(ids).tolist()] == plain_runs(words)
    a, b = [0], [0, 1]
    while len(b) < 3000:
        a, b = b, b + a
    assert [tuple(r) for r in periodic_runs.find_runs(np.array(b)).tolist()] == plain_runs(b)


def test_texts_with_odd_rows(spark):
    # Made up: nothing, white space other than blanks, a long repeat, equal texts side by side.
    texts = {0: None, 1: "", 2: " \n", 3: "x\ty\n" * 12 + "end", 4: "word " * 20_000, 5: "a b c " * 8, 6: "a b c " * 8,
             7: " ".join(map(str, range(5000)))}
    rows = spark.createDataFrame(list(texts.items()), "key int, text string").withColumn("runs", F.lit("clash"))
    got = {r.id: r for r in periodic_runs.periodic_runs(rows, "key", "text").collect()}
    for key, text in texts.items():
        words = (text or "").split()
        runs = plain_runs(words) if key != 4 else [(0, 20_000, 1)]
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert [tuple(r) for r in got[key].runs] == runs
        assert got[key].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic_runs.periodic_runs(rows.limit(0), "key", "text").count() == 0
