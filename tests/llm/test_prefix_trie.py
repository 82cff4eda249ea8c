"""The tree of shared conversation beginnings against a plain dictionary of beginnings."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from txnscore.llm import prefix_trie


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1].encode()) if node else 0
    digest = lambda node: hashlib.sha256(",".join(
        str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node)).encode()).hexdigest()
    return {(min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children[node]),
             leaves[node], saved[node], digest(node)) for node, inside in members.items()}


def frame(spark, conversations):
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return (spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"),
            spark.createDataFrame([(c,) for c in conversations], "conv_id bigint"))


def test_nodes_equal_a_plain_count_for_any_number_of_shards(spark):
    # Invented conversations over few texts, so that beginnings, whole conversations and empty ones repeat.
    rng = random.Random(4)
    some = {c: [(rng.choice("ua"), rng.choice(["", "é", "hello", "ok"])) for _ in range(rng.choice([0, 1, 2, 3, 6]))]
            for c in range(400)}
    # A third of all conversations are equal.
    some |= {c: [("u", "hello"), ("a", "ok"), ("u", "")] for c in range(1_000, 1_200)}
    turns, ids = frame(spark, some)
    want = plain_nodes(some)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for shards in (1, 3, 29):
            spark.conf.set("spark.sql.shuffle.partitions", shards)
            got = [tuple(r) for r in prefix_trie.build_trie(turns, ids).collect()]
            assert len(got) == len(want) and set(got) == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_odd_turns(spark):
    # Invented: missing numbers, roles, texts and conversations, and a role that runs into its text.
    rows = [(1, None, "a", "bc"), (1, 0, None, None), (2, None, "ab", "c"), (None, 1, "a", "lost"), (3, 5, "a", "bc"), (3, 7, "", "")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    want = plain_nodes({1: [("a", "bc"), ("", "")], 2: [("ab", "c")], 3: [("a", "bc"), ("", "")]})
    assert {tuple(r) for r in prefix_trie.build_trie(turns.withColumnRenamed("lost", "x")).collect()} == want
    assert prefix_trie.build_trie(turns.limit(0)).count() == 0
