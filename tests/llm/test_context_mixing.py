"""The mixing language model: plain base scores, valid probabilities, and better ones on held-out texts."""

from __future__ import annotations

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnscore.llm import context_mixing


def test_scores_of_held_out_texts(spark):
    # Made up: two "languages" whose words follow each other; odd rows with missing, blank and long texts.
    rng = np.random.default_rng(3)
    parts = [[a + b for a in "bdfg" for b in "aeiou"], [a + b for a in "klmn" for b in ("ar", "or", "ir")]]

    def text(language: int) -> str:
        words = []
        for _ in range(120):
            known = ["the", "And", "of"] if language else ["der", "und"]
            words.append(rng.choice(known) if rng.random() < 0.5 else "".join(rng.choice(parts[language], rng.integers(2, 5))))
        return " ".join(words)

    texts = {i: text(i % 2) for i in range(600)} | {600: None, 601: "", 602: " \t\n", 603: "Ünseen ÜNSEEN", 605: "x" * 50_000}
    rows = spark.createDataFrame([(i, t, i % 5 > 0, "clash") for i, t in texts.items()], "key int, text string, learn boolean, word string")
    got = {r.id: r for r in context_mixing.score_texts(rows, "key", "text", F.col("learn")).collect()}
    tokens = {i: [*"".join(c.lower() if c.isascii() else c for c in t or "").split(), ""] for i, t in texts.items()}
    counts = Counter(w for i, t in tokens.items() if i % 5 for w in t)
    total = sum(counts.values())
    assert len(got) == len(texts)
    for i, words in tokens.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        plain = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert got[i].base_score == pytest.approx(plain)
        assert got[i].score < 0 and got[i].bits_per_byte > 0
    held_out = [got[i] for i in range(0, 600, 5)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert sum(r.score > r.base_score for r in held_out) > 72
    # 50,000 letters are not likely, however low a probability gets.
    assert got[605].score < -1000


def test_probabilities_of_all_texts_stay_below_one():
    frequent = [("", 50), *((w, c) for w, c in zip(("a", "b", "c"), (90, 40, 13), strict=True))]
    coder = context_mixing.Coder(frequent, 250, 9, 3)
    rng = np.random.default_rng(1)
    tables = rng.integers(-60, 60, (2, context_mixing.CONTEXTS, 1 << context_mixing.TABLE_BITS)).astype(np.int8)
    weights = rng.random((2, context_mixing.GATES, context_mixing.CONTEXTS)).astype(np.float32)
    mixer = context_mixing.Mixer(coder, tables, weights)
    # All texts of up to five words, "?" standing for any rare word: each sequence ends, or goes on.
    texts = [[*(w.encode() for w in words), b""] for n in range(6) for words in product("abc?", repeat=n)]
    ended = np.exp(mixer.score(texts)[0]).sum()
    going_on = np.exp([mixer.score([[*t[:-1], w]])[0][0] for t in texts[-4 ** 3:] for w in (b"a", b"")]).sum()
    assert 0.3 < ended < 1 and going_on < 1
    # One letter or none, then the blank that closes a word: less than everything.
    letters = np.exp(mixer.spell([b"", *(bytes([i]) for i in range(256) if i != 32)])).sum()
    assert 0 < letters < 1


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(1, "some words"), (1, "some words"), (None, None)], "id int, text string")
    got = context_mixing.score_texts(rows, "id", "text", F.lit(False)).collect()
    assert sorted((r.id or 0, r.n_tokens, r.n_known, r.base_score) for r in got) == [(0, 1, 0, 0.0), (1, 3, 0, 0.0), (1, 3, 0, 0.0)]
    assert context_mixing.score_texts(rows.limit(0), "id", "text", F.lit(True)).count() == 0
