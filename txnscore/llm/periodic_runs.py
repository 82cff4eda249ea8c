"""Periodic runs of words: stretches that repeat one passage again and again.

A run is a longest possible stretch in which words one period apart are equal.
Those with at least :data:`LEAST_WORDS` words and :data:`LEAST_REPEATS` periods
are found without trying every period at every place:

* Texts are cut into aligned blocks of 8, 16, 32, ... words. A run whose period
  lies between a block's length and twice that length holds such a block
  and, one period later, the same words again.
* A suffix array keeps all places with equal words together, and a wavelet matrix over
  it answers which of them comes next after a given word. So each block looks up
  its occurrences in the neighbouring window.
* Occurrences so close together form an arithmetic progression. One alone
  gives the distance as candidate period; in a longer one the block itself is
  periodic, and the ends of its own stretch and of the later one give the candidates.

Every candidate is then extended to both sides as far as its period holds. Numpy handles
all blocks of a length, from many texts, at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.llm.arrow import slices

LEAST_WORDS = 24
LEAST_REPEATS = 3
# A run of the least size always holds an aligned block of this many words and its next occurrence.
LEAST_BLOCK = 8
# Texts are searched together until they have this many words.
WORDS_PER_SEARCH = 1 << 17


class RepeatIndex:
    """Answers where equal stretches lie in a sequence of whole numbers."""

    def __init__(self, symbols: np.ndarray) -> None:
        n = self.size = len(symbols)
        # names[k][i] orders the stretches of 2**k symbols; equal ones have equal names.
        self.names = [np.unique(symbols, return_inverse=True)[1].astype(np.int64)]
        while self.names[-1].max() < n - 1:
            half = self.names[-1]
            after = np.zeros(n, np.int64)
            after[:max(0, n - (1 << len(self.names) - 1))] = half[1 << len(self.names) - 1:] + 1
            self.names.append(np.unique(half * (n + 1) + after, return_inverse=True)[1].astype(np.int64))
        suffixes = np.empty(n, np.int64)
        suffixes[self.names[-1]] = np.arange(n)
        # The wavelet matrix: from the highest bit down, zeros before each place, then zeros first.
        self.bits = []
        for bit in range(n.bit_length() - 1, -1, -1):
            is_one = (suffixes >> bit & 1).astype(bool)
            self.bits.append((bit, np.concatenate(([0], np.cumsum(~is_one)))))
            suffixes = np.concatenate((suffixes[~is_one], suffixes[is_one]))

    def places(self, at: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """The part of the suffix array with the stretches of ``2**level`` symbols found at ``at``."""
        names = self.names[min(level, len(self.names) - 1)]
        starts = np.concatenate(([0], np.cumsum(np.bincount(names))))
        return starts[names[at]], starts[names[at] + 1]

    def earlier(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many suffixes from ``low`` to ``high`` start before ``limit``."""
        limit, count = np.minimum(limit, self.size), np.zeros(len(low), np.int64)
        for bit, zeros in self.bits:
            below, above, one = zeros[low], zeros[high], (limit >> bit & 1).astype(bool)
            count += np.where(one, above - below, 0)
            low, high = np.where(one, low - below + zeros[-1], below), np.where(one, high - above + zeros[-1], above)
        return count

    def successor(self, low: np.ndarray, high: np.ndarray, skipped: np.ndarray) -> np.ndarray:
        """The start that comes next after ``skipped`` earlier ones among the suffixes from ``low`` to ``high``."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros in self.bits:
            below, above = zeros[low], zeros[high]
            one = skipped >= above - below
            skipped = np.where(one, skipped - (above - below), skipped)
            low, high = np.where(one, low - below + zeros[-1], below), np.where(one, high - above + zeros[-1], above)
            found |= one.astype(np.int64) << bit
        return found

    def equal_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` and from ``b > a`` on are equal."""
        length = np.zeros(len(a), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            x, y = a + length, b + length
            inside = y < self.size
            names = self.names[level]
            length += (inside & (names[np.where(inside, x, 0)] == names[np.where(inside, y, 0)])).astype(np.int64) << level
        return length

    def equal_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols before ``a`` and before ``b > a`` are equal."""
        length = np.zeros(len(a), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            x, y = a - length - (1 << level), b - length - (1 << level)
            inside, names = x >= 0, self.names[level]
            length += (inside & (names[np.where(inside, x, 0)] == names[np.where(inside, y, 0)])).astype(np.int64) << level
        return length


def candidate_periods(index: RepeatIndex) -> tuple[np.ndarray, np.ndarray]:
    """Places of blocks, and the periods of the runs that they may lie in."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    level = LEAST_BLOCK.bit_length() - 1
    while 1 << level <= index.size and level < len(index.names):
        block = 1 << level
        at = np.arange(0, index.size - block + 1, block)
        low, high = index.places(at, level)
        repeats = high - low > 1
        at, low, high = at[repeats], low[repeats], high[repeats]
        if block == LEAST_BLOCK:
            skipped = index.earlier(low, high, at + 1)
            some = skipped < high - low
            following = index.successor(low[some], high[some], skipped[some])
            found.append((at[some], following - at[some]))
        skipped = index.earlier(low, high, at + block)
        count = index.earlier(low, high, at + 2 * block) - skipped
        some = count > 0
        at, low, high, skipped, count = (x[some] for x in (at, low, high, skipped, count))
        first = index.successor(low, high, skipped)
        found.append((at[count == 1], (first - at)[count == 1]))
        many = count > 1
        at, first = at[many], first[many]
        step = index.successor(low[many], high[many], skipped[many] + 1) - first
        # Where the block's own period stops holding, around the block and around the later one.
        for stops in (index.equal_after, lambda a, b: -index.equal_before(a, b)):
            period = first + stops(first, first + step) - at - stops(at, at + step)
            found.append((at, period))
        level += 1
    at, period = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found, strict=True) if found else ((), ())))
    good = (period > 0) & (at + period < index.size)
    return at[good], period[good]


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """``start, length, period`` of every run in a row each, by start, then period."""
    if len(symbols) < LEAST_WORDS:
        return np.zeros((0, 3), np.int64)
    index = RepeatIndex(symbols)
    at, period = candidate_periods(index)
    start = at - index.equal_before(at, at + period)
    length = at + period + index.equal_after(at, at + period) - start
    long = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    runs = np.stack((start, length, period), axis=1)[long]
    # A multiple of a run's period gives the same stretch again; the smallest one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def may_repeat(symbols: np.ndarray) -> np.ndarray:
    """Places where the next :data:`LEAST_BLOCK` symbols may occur twice: no such place is missed."""
    mixed = symbols.astype(np.uint64)
    for level in range(LEAST_BLOCK.bit_length() - 1):
        step = 1 << level
        mixed = mixed[:-step] * np.uint64(0x9E3779B97F4A7C15) + (mixed[step:] ^ (mixed[step:] >> np.uint64(29)))
    order = np.argsort(mixed)
    equal = mixed[order[1:]] == mixed[order[:-1]]
    return np.concatenate((order[1:][equal], order[:-1][equal]))


def search_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, given as words."""
    symbols, ends = [], np.cumsum([0, *map(len, texts)])
    for words, start in zip(texts, ends.tolist(), strict=False):
        # A word is named by its first place, so different texts have no symbol in common.
        first: dict[bytes, int] = {}
        symbols.append(np.fromiter(map(first.setdefault, words, range(start, start + len(words))), np.int64, len(words)))
    runs = [np.zeros((0, 3), np.int64)] * len(texts)
    joined = np.concatenate(symbols) if symbols else np.zeros(0, np.int64)
    if len(joined) < LEAST_WORDS:
        return runs
    chosen = np.unique(np.searchsorted(ends, may_repeat(joined), side="right") - 1)
    chosen = [i for i in chosen.tolist() if len(texts[i]) >= LEAST_WORDS]
    if chosen:
        found = find_runs(np.concatenate([symbols[i] for i in chosen]))
        starts = np.cumsum([0, *(len(texts[i]) for i in chosen)])
        owner = np.searchsorted(starts, found[:, 0], side="right") - 1
        found[:, 0] -= starts[owner]
        cuts = np.searchsorted(owner, np.arange(len(chosen) + 1))
        for k, i in enumerate(chosen):
            runs[i] = found[cuts[k]:cuts[k + 1]]
    return runs


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The text with each run cut down to its first period, words joined by one blank."""
    if len(runs):
        kept = np.ones(len(words), bool)
        for start, length, period in runs.tolist():
            kept[start + period:start + length] = False
        words = [words[i] for i in np.nonzero(kept)[0].tolist()]
    return b" ".join(words)


def periodic_runs(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, runs array<struct<start, length, period>>, collapsed`` of every whole text.

    Words are separated by ASCII white space and numbered from 0; ``runs`` go by start, then
    period. ``collapsed`` is the text without the repeats. NULL counts as
    a text without words. Repeated ids stay repeated. A task holds about 200 bytes for each word of its
    longest text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            start = words_held = 0
            texts: list[list[bytes]] = []
            for at, text in enumerate(batch.column(1).to_pylist(), 1):
                texts.append((text or "").encode("utf-8").split())
                words_held += len(texts[-1])
                if words_held < WORDS_PER_SEARCH and at < batch.num_rows:
                    continue
                runs = search_texts(texts)
                flat = np.concatenate(runs)
                fields = [pa.array(flat[:, k], pa.int64()) for k in range(3)]
                ends = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)),
                     pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                     pa.array(map(collapse, texts, runs), pa.binary()).cast(pa.string())], names=["id", "runs", "collapsed"])
                start, words_held, texts = at, 0, []

    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.select("id", F.expr("array(named_struct('start', 0L, 'length', 0L, 'period', 0L))").alias("runs"),
                       F.lit("").alias("collapsed")).schema
    return rows.mapInArrow(run, kind)
