"""The tree of shared beginnings of conversations.

Every distinct sequence of first turns is a node; the conversations that start
with it are its members. Training on a whole subtree at once needs each shared
turn only once, which is what the node statistics measure.

A conversation becomes a path of turn digests. Paths are sorted across shards
by range partitioning, so a node's members are neighbours. Most nodes lie in
one shard, which finishes them in one pass with a stack. Only beginnings that a cut
between two shards runs through span several: these form the skeleton, the trie
of the paths where the shards were cut. Every task gets the skeleton's
shape, two numbers for each shard, and reports partial sums for its nodes, which are
then added up. No node is ever gathered in one task, however many members it has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnscore.llm.arrow import rows_to_batches, slices

DIGEST_BYTES = 16
IDS_PER_ROW = 10_000
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()

NODE_SCHEMA = ("shard bigint, depth bigint, conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
               "saved_tokens bigint, ends_sha256 string, parent_conv_id bigint, origin bigint, parent_origin bigint, "
               "part bigint, ends string")
_ARROW_SCHEMA = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                           for name, kind in (field.split() for field in NODE_SCHEMA.split(", "))])


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common before they part."""
    low, high = 0, min(len(a), len(b)) // DIGEST_BYTES + 1
    while high - low > 1:
        middle = (low + high) // 2
        if a[low * DIGEST_BYTES:middle * DIGEST_BYTES] == b[low * DIGEST_BYTES:middle * DIGEST_BYTES]:
            low = middle
        else:
            high = middle
    return low


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, sizes``: digests of all turns in a row, and the bytes of their texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The role's length keeps "a" + "bc" apart from "ab" + "c".
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256),
                         1, 2 * DIGEST_BYTES)
    steps = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("size")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("bigint").alias("conv_id"), F.lit(None).cast(steps.schema["step"].dataType).alias("step")))
    ordered = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return ordered.select("conv_id", F.unhex(F.array_join("steps.digest", "")).alias("path"), F.col("steps.size").alias("sizes"))


def shard_cuts(sharded: DataFrame) -> list[tuple[int, int, int]]:
    """For each shard with rows: its number, the turns that its first path shares with
    the last path of the shard before (-1 if there is none) and with its own last path."""
    ends = (sharded.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
            .withColumn("before", F.lag("last").over(Window.orderBy("shard"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [(r["shard"], -1 if r["before"] is None else shared_turns(r["before"], r["first"]),
                     shared_turns(r["first"], r["last"])) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist([dict(zip(("shard", "before", "within"), r, strict=True)) for r in rows])

    return sorted(tuple(r) for r in ends.mapInArrow(run, "shard bigint, before bigint, within bigint").collect())


def skeleton_origins(cuts: list[tuple[int, int, int]], shard: int) -> tuple[list[int], int]:
    """Where the nodes that ``shard`` shares with the one before it began, by depth, and the
    depth down to which nodes of its last path go on in the next shard."""
    origins: list[int] = []
    for at, (number, before, within) in enumerate(cuts):
        if at:
            # Nodes of the last path in the shard before: they began there unless they came in with its first path.
            previous, kept = cuts[at - 1][0], min(len(origins), cuts[at - 1][2] + 1)
            origins = [origins[d] if d < kept else previous for d in range(before + 1)]
        if number == shard:
            return origins, cuts[at + 1][1] if at + 1 < len(cuts) else -1
    raise ValueError(f"no shard {shard}")


class _Node:
    __slots__ = ("children", "ends", "has_child", "leaves", "low", "members", "origin", "saved", "size", "waiting")

    def __init__(self, size: int, origin: int | None) -> None:
        self.size, self.origin, self.low = size, origin, None
        self.members = self.children = self.leaves = self.saved = 0
        self.has_child = False
        self.ends: list[int] = []
        self.waiting: list[tuple] = []


def scan_shard(paths: Iterator[tuple[int, bytes, list[int]]], shard: int, origins: list[int],
               open_depth: int) -> Iterator[tuple]:
    """Rows of :data:`NODE_SCHEMA` for the nodes of one sorted shard of ``conv_id, path, sizes``.

    A finished node has no ``origin``. A skeleton node is named by the shard
    where it began and its depth; its rows hold this shard's part of the sums.
    A node counts as a child, and its text as needed once, where it begins, and as a leaf where it ends.
    """
    stack: list[_Node] = []
    last = b""

    def leave(depth: int, goes_on: bool) -> Iterator[tuple]:
        node = stack.pop()
        begins = node.origin is None
        node.saved += node.size * (node.members - begins)
        node.leaves += not (node.has_child or goes_on)
        if stack:
            parent = stack[-1]
            parent.members += node.members
            parent.saved += node.saved
            parent.leaves += node.leaves
            parent.low = node.low if parent.low is None else min(parent.low, node.low)
        sums = (shard, depth, node.low, node.members, node.children, node.leaves, node.saved)
        if begins and not goes_on:
            for child in node.waiting:
                yield (*child, node.low, None, None, 0, None)
            ends = ",".join(map(str, node.ends)).encode()
            row = (*sums, hashlib.sha256(ends).hexdigest())
            if depth:
                stack[-1].waiting.append(row)
            else:
                yield (*row, None, None, None, 0, None)
            return
        origin = shard if begins else node.origin
        for child in node.waiting:
            yield (*child, None, None, origin, 0, None)
        above = None if not depth else shard if stack[-1].origin is None else stack[-1].origin
        for part in range(0, max(1, len(node.ends)), IDS_PER_ROW):
            ends = ",".join(map(str, node.ends[part:part + IDS_PER_ROW])) or None
            yield (*(sums if not part else (shard, depth, None, 0, 0, 0, 0)), None, None, origin, above, part, ends)

    for conv_id, path, sizes in paths:
        if stack:
            common = shared_turns(last, path)
        else:
            stack.append(_Node(0, origins[0] if origins else None))
            common = 0
        while len(stack) > common + 1:
            yield from leave(len(stack) - 1, False)
        for depth in range(common + 1, len(path) // DIGEST_BYTES + 1):
            # Only the first path can hold nodes from the shard before: those above the cut.
            origin = origins[depth] if not last and depth < len(origins) else None
            stack[-1].has_child = True
            stack[-1].children += origin is None
            stack.append(_Node(sizes[depth - 1], origin))
        top = stack[-1]
        top.members += 1
        top.low = conv_id if top.low is None else min(top.low, conv_id)
        top.ends.append(conv_id)
        last = path
    while stack:
        yield from leave(len(stack) - 1, len(stack) - 1 <= open_depth)


def _skeleton_ends(pieces: DataFrame) -> DataFrame:
    """``origin, depth, ends_sha256`` from lists of conversation ids, hashed piece by piece in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in slices(batches, 64) for r in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found = []
        for (origin, depth), group in groupby(rows, lambda r: r[:2]):
            digest = hashlib.sha256()
            for at, (*_, ends) in enumerate(group):
                digest.update((b"," if at else b"") + ends.encode())
            found.append({"origin": origin, "depth": depth, "ends_sha256": digest.hexdigest()})
        if found:
            yield pa.RecordBatch.from_pylist(found)

    order = ["origin", "depth", "shard", "part"]
    return (pieces.select(*order, "ends").repartition("origin", "depth").sortWithinPartitions(*order)
            .mapInArrow(run, "origin bigint, depth bigint, ends_sha256 string"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256``.

    ``turns`` holds ``conv_id, turn, role, text``; ``conversations`` may list further ``conv_id``
    that have no turns. Turns go by ``turn``, NULL first, equal ones by a digest of their content. A NULL
    role or text counts as empty; rows without a ``conv_id`` belong to no conversation.
    A node is named by its smallest member and its depth. ``saved_tokens`` are the bytes that its subtree saves
    by holding shared turns once; ``ends_sha256`` covers the ids of the conversations that end
    there. A task holds the digests of one conversation and the nodes of one shard.
    """
    sharded = (conversation_paths(turns, conversations).repartitionByRange("path", "conv_id")
               .sortWithinPartitions("path", "conv_id")
               .select(F.spark_partition_id().cast("bigint").alias("shard"), "conv_id", "path", "sizes").checkpoint())
    cuts = turns.sparkSession.sparkContext.broadcast(shard_cuts(sharded))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in slices(batches) for r in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for shard, group in groupby(rows, lambda r: r[0]):
            nodes = scan_shard((r[1:] for r in group), shard, *skeleton_origins(cuts.value, shard))
            yield from rows_to_batches(nodes, _ARROW_SCHEMA, lambda r: 128 + len(r[-1] or ""))

    nodes = sharded.mapInArrow(run, NODE_SCHEMA).checkpoint()
    parts = nodes.where("origin IS NOT NULL")
    sums = parts.groupBy("origin", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent_origin").alias("parent_origin"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    skeleton = (sums.join(_skeleton_ends(parts.where("ends IS NOT NULL")), ["origin", "depth"], "left")
                .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)))
                .withColumn("parent_conv_id", F.lit(None).cast("bigint")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    every = nodes.where("origin IS NULL").select(*columns, "parent_origin").unionByName(
        skeleton.select(*columns, "parent_origin"))
    above = sums.select(F.col("origin").alias("parent_origin"), (F.col("depth") + 1).alias("depth"),
                        F.col("conv_id").alias("skeleton_parent"))
    return every.join(above, ["parent_origin", "depth"], "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "skeleton_parent").alias("parent_conv_id"), *columns[3:])
