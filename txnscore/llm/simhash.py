"""Near-duplicate texts by SimHash: 64-bit fingerprints, linked when few bits differ.

Fingerprints are compared exactly, in tiles: within a tile, or between two,
numpy counts the differing bits of whole blocks of pairs at once, and blocks
whose own numbers of set bits are too far apart are skipped unseen.

Two fingerprints that differ in at most ``r`` bits agree in at least
``parts - r`` of any ``parts`` sections of their bits, so only fingerprints
that share such sections need to meet in a tile; no link is lost by it. A
group sharing sections that outgrows one tile is split into several, which
meet pairwise in different tasks. Tiles report links that connect their
members rather than all close pairs, so a large group of copies costs no more
rows than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.llm.arrow import slices
from txnscore.llm.components import connected_components

BITS = 64
HASH_SEED = 42
SECTIONS = 5
TILE_ROWS = 4096
BLOCK_ROWS = 512


def fingerprint(text: str, shingle_words: int) -> int:
    """Each bit is set when it is set in over half of the hashes of the word shingles.

    Only A to Z are lower-cased and only ASCII white space separates words.
    Repeated shingles count each time; a shorter text is one shingle; a text
    without words has fingerprint 0. The result is a signed 64-bit integer.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[len(words) - n:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        block = hashes[at:at + (1 << 16)].view(np.uint8)
        counts += np.unpackbits(block, bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def fingerprint_texts(texts: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """``id, simhash`` of every whole text; NULL counts as a text without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = [fingerprint(t or "", shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             names=["id", "simhash"])

    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, rows.select("id", F.lit(0).cast("bigint").alias("simhash")).schema)


def close_pairs(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs from ``a`` and ``b`` (uint64) that differ in at most ``radius`` bits.

    Both arrays must be ordered by their number of set bits, so that a block's
    first and last members bound the numbers of the rest.
    """
    set_a, set_b = np.bitwise_count(a).astype(int), np.bitwise_count(b).astype(int)
    for i in range(0, len(a), BLOCK_ROWS):
        left = a[i:i + BLOCK_ROWS]
        low, high = set_a[i] - radius, set_a[i + len(left) - 1] + radius
        for j in range(0, len(b), BLOCK_ROWS):
            right = b[j:j + BLOCK_ROWS]
            if set_b[j] > high or set_b[j + len(right) - 1] < low:
                continue
            x, y = np.nonzero(np.bitwise_count(left[:, None] ^ right) <= radius)
            yield x + i, y + j


def connecting_links(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int]]:
    """Of the given pairs of positions below ``n``, a few that connect the same positions."""
    root = list(range(n))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for xs, ys in pairs:
        for x, y in zip(xs.tolist(), ys.tolist(), strict=True):
            a, b = find(x), find(y)
            if a != b:
                root[max(a, b)] = min(a, b)
                yield x, y


def link_fingerprints(prints: DataFrame, radius: int = 3, sections: int = SECTIONS,
                      tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``a, b`` between ids that connect all fingerprints within ``radius`` bits.

    ``prints`` holds ``id, simhash`` with each fingerprint once.
    """
    edges = [BITS * i // sections for i in range(sections + 1)]
    masks = [sum((1 << edges[s + 1]) - (1 << edges[s]) for s in kept)
             for kept in combinations(range(sections), sections - radius)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keyed = prints.select("id", "simhash", F.posexplode(F.array(*[
        F.col("simhash").bitwiseAND(F.lit(m).cast("bigint")) for m in signed])).alias("section", "key"))
    groups = keyed.groupBy("section", "key").agg(F.count("id").alias("members")).where("members > 1")
    tiles = F.ceil(F.col("members") / tile_rows).cast("int")
    member = F.struct(F.bit_count("simhash").alias("set_bits"), "simhash", "id")
    placed = (keyed.join(groups, ["section", "key"])
              .select("section", "key", tiles.alias("tiles"), member.alias("member"),
                      F.pmod(F.xxhash64("simhash"), tiles).cast("int").alias("tile")))
    # A tile of a split group goes to one meeting with every tile, itself included.
    meeting = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct(
        F.least(t, F.col("tile")).alias("first"), F.greatest(t, F.col("tile")).alias("second")))
    met = (placed.select("section", "key", "tile", "member", F.explode(meeting).alias("meeting"))
           .groupBy("section", "key", "meeting")
           .agg(F.collect_list(F.when(F.col("tile") == F.col("meeting.first"), F.col("member"))).alias("a"),
                F.collect_list(F.when(F.col("tile") != F.col("meeting.first"), F.col("member"))).alias("b"))
           .select(F.sort_array("a").alias("a"), F.sort_array("b").alias("b")))

    def columns(members: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat = members.flatten()
        starts = np.concatenate(([0], np.cumsum(members.value_lengths().to_numpy())))
        return starts, flat.field(1).to_numpy().view(np.uint64), flat.field(2).to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found: list[tuple[int, int]] = []
            (at_a, print_a, id_a), (at_b, print_b, id_b) = columns(batch.column(0)), columns(batch.column(1))
            for i in range(batch.num_rows):
                a, ids = print_a[at_a[i]:at_a[i + 1]], id_a[at_a[i]:at_a[i + 1]]
                b = print_b[at_b[i]:at_b[i + 1]]
                if len(a) == 2 and not len(b):
                    pairs = [(0, 1)] if (int(a[0]) ^ int(a[1])).bit_count() <= radius else []
                elif len(b):
                    ids = np.concatenate((ids, id_b[at_b[i]:at_b[i + 1]]))
                    pairs = connecting_links(len(ids), ((x, y + len(a)) for x, y in close_pairs(a, b, radius)))
                else:
                    pairs = connecting_links(len(a), close_pairs(a, a, radius))
                found += [(int(ids[x]), int(ids[y])) for x, y in pairs]
            yield pa.RecordBatch.from_pydict({"a": pa.array([x for x, _ in found], pa.int64()),
                                              "b": pa.array([y for _, y in found], pa.int64())})

    return met.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(texts: DataFrame, id_col: str, text_col: str, shingle_words: int = 3,
                    radius: int = 3) -> DataFrame:
    """``id, simhash, component_id`` of every text.

    Texts whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id that links lead to, the text's own
    included. Ids must be integers. Rows without an id keep their fingerprint
    and take the component of equal or close texts, NULL if there are none.
    """
    prints = fingerprint_texts(texts, id_col, text_col, shingle_words).checkpoint()
    distinct = prints.groupBy("simhash").agg(F.min("id").alias("id"))
    links = link_fingerprints(distinct.where("id IS NOT NULL"), radius)
    roots = connected_components(links)
    classes = (distinct.join(roots, distinct["id"] == roots["node"], "left")
               .select("simhash", F.coalesce("component", "id").alias("component_id")))
    return prints.join(classes, "simhash").select("id", "simhash", "component_id")
