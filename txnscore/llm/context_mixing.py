"""A language model that mixes bit predictions, and the probability it gives to texts.

A text is a sequence of lower-cased words and an end. Frequent words have a Huffman code of their own; all others
start with an escape. Every bit of a code is predicted by several tables, each looked up by a hash of the
bit's place in the code and a context: the last very frequent word (which tells the language), the word before, or the two words before.
The tables hold what followed these contexts in the training texts. A logistic mixer weighs the predictions with
weights chosen by how sure they are. The weights start from values learned on training texts that did not fill the tables
and are refined block by block along each text.

What follows an escape is either recalled whole, as often as the word occurs in training, or spelled letter by letter
with the same kind of tables and mixer over the last two, four and six letters. So each different word is spelled once, not at every occurrence.

Everything learned is summed over all training texts in parallel. Broadcast are only tables of a fixed size and the frequent
words, which make up one in :data:`FREQUENT` of all tokens each, so there are no more than that many.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.llm.arrow import rows_to_batches, slices
from txnscore.session import new_run_dir

FREQUENT = 1 << 20
# Words seen fewer times say more about how words are spelled than about themselves.
LEAST_COUNT = 12
# Words that tell a text's language: the first so many by frequency.
VERY_FREQUENT = 256
TABLE_BITS = 20
CONTEXTS = 3
SEGMENT = 1 << 15
# Predictions are kept as log-odds in steps of 1/16.
STEPS = 16.0
SURE = 24
GATES = 9
BLOCK_WORDS = 128
RATE = 0.003
WORDS_PER_BATCH = 1 << 16
# One in so many training texts, and words, teaches the mixer instead of the tables.
MIXER_SHARE = 9
SMOOTHING = 0.1
END = b""
ESCAPE, FIRST_WORD = 256, 257


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A to Z lower-cased, then the end: an empty word."""
    return [*(text or "").encode("utf-8").lower().split(), END]


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Huffman code lengths of symbols with these counts."""
    n = len(counts)
    order = np.argsort(counts, kind="stable")
    weights = [int(c) for c in counts[order]] + [0] * (n - 1)
    parent = [0] * (2 * n - 1)
    leaf, inner = 0, n
    for new in range(n, 2 * n - 1):
        for _ in range(2):
            if leaf < n and (inner >= new or weights[leaf] <= weights[inner]):
                chosen, leaf = leaf, leaf + 1
            else:
                chosen, inner = inner, inner + 1
            weights[new] += weights[chosen]
            parent[chosen] = new
    depth = [0] * (2 * n - 1)
    for node in range(2 * n - 3, -1, -1):
        depth[node] = depth[parent[node]] + 1
    lengths = np.zeros(n, np.int32)
    lengths[order] = depth[:n]
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """A code for every length, none of which starts another, each with a 1 put in front."""
    codes, code, before = np.zeros(len(lengths), np.int32), 0, 0
    for i in np.lexsort((np.arange(len(lengths)), lengths)).tolist():
        code <<= int(lengths[i]) - before
        before = int(lengths[i])
        codes[i] = code | 1 << before
        code += 1
    return codes


@dataclass
class Coder:
    """Turns words into symbols with contexts, and symbols into bits.

    Symbols 0 to 255 are letters, 256 is the escape, and frequent words follow, the most frequent first.
    """

    frequent: list[tuple[str, int]]
    n_tokens: int
    n_distinct: int
    n_once: int
    words: dict[bytes, int] = field(init=False)

    def __post_init__(self) -> None:
        self.words = {word.encode("utf-8"): FIRST_WORD + i for i, (word, _) in enumerate(self.frequent)}
        counts = np.array([c for _, c in self.frequent], np.int64)
        self.n_rare = int(self.n_tokens - counts.sum())
        letters = np.zeros(256, np.int64)
        for word, count in self.frequent:
            letters += np.bincount(np.frombuffer(word.encode("utf-8") + b" ", np.uint8), minlength=256) * count
        # No count is so small that a code exceeds 30 bits.
        words = np.maximum(np.concatenate(([self.n_rare], counts)), 1 + self.n_tokens // FREQUENT)
        lengths = [code_lengths(letters + 1 + letters.sum() // 4096), code_lengths(words)]
        self.lengths = np.concatenate(lengths)
        self.codes = np.concatenate([canonical_codes(x) for x in lengths])
        self.base = np.concatenate((np.zeros(FIRST_WORD), np.log10((counts + SMOOTHING) / self.base_total)))

    @property
    def new_share(self) -> float:
        """How often a rare word is a new one, judged by those seen once, and so has to be spelled."""
        return min(0.95, max(0.05, self.n_once / max(1, self.n_rare)))

    @property
    def base_total(self) -> float:
        return self.n_tokens + SMOOTHING * (self.n_distinct + 1)

    def identify(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.words.get, words, repeat(ESCAPE)), np.int32, len(words))

    def word_contexts(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For every word: the last very frequent word, the word before and the two words before, as numbers."""
        before = np.zeros((CONTEXTS, len(ids)), np.uint32)
        marks = np.where((ids >= FIRST_WORD) & (ids < FIRST_WORD + VERY_FREQUENT), np.arange(len(ids), dtype=np.int32), -1)
        # The end of the text before is no context.
        marks[starts[1:] - 1] = starts[1:] - 1
        last = np.maximum.accumulate(marks)[:-1]
        before[0, 1:] = np.where(last >= 0, ids[last], 0)
        before[1, 1:] = ids[:-1]
        before[:2, starts] = 0
        before[2, 1:] = before[1, :-1] * np.uint32(0x85EBCA6B) + before[1, 1:]
        before[2, starts] = 1
        return before

    def spell(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Letters of words, each closed by a blank; their contexts; the number of letters of each word."""
        letters = np.frombuffer(b"".join([w + b" " for w in words]), np.uint8)
        sizes = np.fromiter(map(len, words), np.int32, len(words)) + 1
        place = np.arange(len(letters), dtype=np.int32) - np.repeat(np.cumsum(sizes, dtype=np.int32) - sizes, sizes)
        contexts = np.zeros((CONTEXTS, len(letters)), np.uint32)
        history = np.full(len(letters), 1 << 31, np.uint32)
        for back in range(1, 7):
            history[back:] += np.where(place[back:] >= back, letters[:-back] + np.uint32(1), np.uint32(0)) * np.uint32(257 ** back & 0xFFFFFFFF)
            if back % 2 == 0:
                contexts[back // 2 - 1] = history
        return letters.astype(np.int32), contexts, sizes

    def bits(self, symbols: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """For every bit of the symbols' codes: its symbol's place, its value, and a table slot for each context."""
        lengths = self.lengths[symbols]
        owner = np.repeat(np.arange(len(symbols), dtype=np.int32), lengths)
        left = np.repeat(np.cumsum(lengths, dtype=np.int32), lengths) - np.arange(1, len(owner) + 1, dtype=np.int32)
        code = np.repeat(self.codes[symbols], lengths) >> left
        node = (code >> 1).astype(np.uint32) * np.uint32(0xC2B2AE35)
        slots = []
        for context in contexts:
            mixed = np.repeat((context ^ context >> np.uint32(15)) * np.uint32(0x9E3779B1), lengths) + node
            slots.append((mixed ^ mixed >> np.uint32(16)) * np.uint32(0x85EBCA6B) >> np.uint32(32 - TABLE_BITS))
        return owner, code & 1, slots


def _starts(texts: list[list[bytes]]) -> np.ndarray:
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.cumsum(sizes) - sizes


class Tallies:
    """How often a 0 and a 1 followed in each slot of each table, first of words, then of letters."""

    def __init__(self) -> None:
        self.counts = np.zeros((2, CONTEXTS, 2 << TABLE_BITS), np.int64)

    def add(self, coder: Coder, symbols: np.ndarray, contexts: np.ndarray, letters: int, times: np.ndarray | int = 1) -> None:
        owner, bit, slots = coder.bits(symbols, contexts)
        times = times[owner] if isinstance(times, np.ndarray) else np.int64(times)
        for table, slot in zip(self.counts[letters], slots, strict=True):
            np.add.at(table, slot.astype(np.int64) << 1 | bit, times)

    def segments(self) -> Iterator[tuple[int, bytes]]:
        for number, part in enumerate(self.counts.reshape(-1, SEGMENT)):
            if part.any():
                # Byte by byte, so that the many zeros lie together and compress well.
                yield number, np.ascontiguousarray(part.view(np.uint8).reshape(-1, 8).T).tobytes()


def _text_groups(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Rows whose texts have about ``WORDS_PER_BATCH`` words together, with these words."""
    for batch in slices(batches):
        start, held, texts = 0, 0, []
        for at, text in enumerate(batch.column(column).to_pylist(), 1):
            texts.append(words_of(text))
            held += len(texts[-1])
            if held >= WORDS_PER_BATCH or at == batch.num_rows:
                yield batch.slice(start, at - start), texts
                start, held, texts = at, 0, []


def count_words(texts: DataFrame) -> DataFrame:
    """``word, count`` of ``text`` over rows that ``teaches`` is true for; other rows' words count 0.

    The end of a text is an empty word.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> Iterator[tuple[bytes, int]]:
            found: tuple[Counter, Counter] = Counter(), Counter()
            for batch in slices(batches, 64):
                for text, teaches in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    found[teaches].update(words_of(text))
                if len(found[1]) > 1 << 19 or len(found[0]) > 1 << 19:
                    yield from found[1].items()
                    yield from ((word, 0) for word in found[0] if word not in found[1])
                    found = Counter(), Counter()
            yield from found[1].items()
            yield from ((word, 0) for word in found[0] if word not in found[1])

        schema = pa.schema([("word", pa.binary()), ("count", pa.int64())])
        yield from rows_to_batches(counted(), schema, lambda r: len(r[0]) + 16)

    return (texts.select("text", "teaches").mapInArrow(run, "word binary, count bigint").groupBy("word")
            .agg(F.sum("count").alias("count")).select(F.col("word").cast("string").alias("word"), "count"))


@dataclass
class Mixer:
    """Log-odds tables and the weights that texts start with, for words and for letters."""

    coder: Coder
    tables: np.ndarray
    weights: np.ndarray

    def inputs(self, symbols: np.ndarray, contexts: np.ndarray, letters: int) -> tuple[np.ndarray, ...]:
        """For every bit: its symbol's place, the gate that chooses its weights, and the log-odds against its value."""
        owner, bit, slots = self.coder.bits(symbols, contexts)
        odds = np.stack([table.take(slot) for table, slot in zip(self.tables[letters], slots, strict=True)])
        sure = np.abs(odds[1:])
        gate = (sure > 0).view(np.int8) + (sure > SURE)
        return owner, (gate[0] * 3 + gate[1]).astype(np.int32), odds * ((1 - 2 * bit) / STEPS).astype(np.float32)

    def score(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Natural logarithm of the probability of each text's codes, and the ids of all words."""
        words = [w for text in texts for w in text]
        starts, ids = _starts(texts), self.coder.identify(words)
        text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(starts, append=len(words)))
        contexts = self.coder.word_contexts(ids, starts)
        block = (np.arange(len(ids)) - starts[text]) // BLOCK_WORDS
        order = np.argsort(block, kind="stable")
        weights = np.tile(self.weights[0].T[:, None], (1, len(texts), 1)).reshape(CONTEXTS, -1)
        lost = np.zeros(len(texts))
        for part in np.split(order, np.cumsum(np.bincount(block))[:-1]):
            owner, gate, inputs = self.inputs(ids[part], contexts[:, part], 0)
            at = text[part][owner]
            row = gate + GATES * at
            odds = sum(w.take(row) * x for w, x in zip(weights, inputs, strict=True))
            against = np.exp(np.clip(odds, -20, 20))
            lost += np.bincount(at, np.log(1 + against), len(texts))
            error = against / (1 + against) * np.float32(RATE)
            for w, x in zip(weights, inputs, strict=True):
                w -= np.bincount(row, error * x, len(w)).astype(np.float32)
        return -lost, ids

    def spell(self, words: list[bytes]) -> np.ndarray:
        """Natural logarithm of the probability of each word's letters."""
        letters, contexts, sizes = self.coder.spell(words)
        owner, gate, inputs = self.inputs(letters, contexts, 1)
        odds = sum(w.take(gate) * x for w, x in zip(self.weights[1].T, inputs, strict=True))
        lost = np.bincount(owner, np.log(1 + np.exp(np.clip(odds, -20, 20))), len(letters))
        return -np.add.reduceat(lost, np.cumsum(sizes) - sizes) if len(words) else np.zeros(0)

    def slopes(self, symbols: np.ndarray, contexts: np.ndarray, letters: int) -> np.ndarray:
        """For every gate: gradient and curvature of the loss by the weights."""
        _, gate, x = self.inputs(symbols, contexts, letters)
        wrong = 1 / (1 + np.exp(-np.clip(sum(w.take(gate) * v for w, v in zip(self.weights[letters].T, x, strict=True)), -20, 20)))
        gradient = [np.bincount(gate, wrong * v, GATES) for v in x]
        curvature = [np.bincount(gate, wrong * (1 - wrong) * v * u, GATES) for v in x for u in x]
        return np.stack(gradient + curvature, axis=1)


def _per_task(rows: DataFrame, shared, fill, start, schema: str, finish) -> DataFrame:
    """Rows that each task makes, by ``finish``, of one object filled by ``fill(object, shared, batches)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = start()
        fill(gathered, shared.value, batches)
        for row in finish(gathered):
            yield pa.RecordBatch.from_pylist([row])

    return rows.mapInArrow(run, schema)


def _word_symbols(coder: Coder, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, texts in _text_groups(batches, 0):
        ids = coder.identify([w for text in texts for w in text])
        yield ids, coder.word_contexts(ids, _starts(texts))


def _letter_symbols(coder: Coder, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in slices(batches, 1 << 12):
        letters, contexts, sizes = coder.spell([w.encode("utf-8") for w in batch.column(0).to_pylist()])
        yield letters, contexts, np.repeat(batch.column(1).to_numpy(), sizes)


def _fill_tables(texts: DataFrame, rare: DataFrame, coder) -> np.ndarray:
    """Log-odds tables from all tallies; only finished segments reach the driver."""
    def of_texts(tallies: Tallies, coder: Coder, batches: Iterator[pa.RecordBatch]) -> None:
        for ids, contexts in _word_symbols(coder, batches):
            tallies.add(coder, ids, contexts, 0)

    def of_words(tallies: Tallies, coder: Coder, batches: Iterator[pa.RecordBatch]) -> None:
        for letters, contexts, times in _letter_symbols(coder, batches):
            tallies.add(coder, letters, contexts, 1, times)

    pack = lambda tallies: ({"segment": n, "counts": c} for n, c in tallies.segments())
    kind = "segment bigint, counts binary"
    partial = _per_task(texts, coder, of_texts, Tallies, kind, pack).union(
        _per_task(rare, coder, of_words, Tallies, kind, pack))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in slices(batches, 16) for r in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for segment, group in groupby(rows, lambda r: r[0]):
            total = np.zeros(SEGMENT, np.int64)
            for _, counts in group:
                total += np.ascontiguousarray(np.frombuffer(counts, np.uint8).reshape(8, -1).T).view(np.int64)[:, 0]
            odds = np.log((total[1::2] + 0.4) / (total[::2] + 0.4)) * STEPS
            yield pa.RecordBatch.from_pydict({"segment": [segment], "odds": [np.clip(np.rint(odds), -127, 127).astype(np.int8).tobytes()]})

    summed = partial.repartition("segment").sortWithinPartitions("segment").mapInArrow(run, "segment bigint, odds binary")
    tables = np.zeros((2 * CONTEXTS * (2 << TABLE_BITS) // SEGMENT, SEGMENT // 2), np.int8)
    for segment, odds in summed.collect():
        tables[segment] = np.frombuffer(odds, np.int8)
    return tables.reshape(2, CONTEXTS, -1)


def _learn_weights(texts: DataFrame, rare: DataFrame, mixer: Mixer) -> None:
    """Improve the starting weights by Newton's method, on sums over all given texts and words."""
    def of_texts(sums: list, mixer: Mixer, batches: Iterator[pa.RecordBatch]) -> None:
        sums.extend(mixer.slopes(*x, 0) for x in _word_symbols(mixer.coder, batches))

    def of_words(sums: list, mixer: Mixer, batches: Iterator[pa.RecordBatch]) -> None:
        sums.extend(mixer.slopes(letters, contexts, 1) for letters, contexts, _ in _letter_symbols(mixer.coder, batches))

    for _ in range(2):
        shared = texts.sparkSession.sparkContext.broadcast(mixer)
        for letters, (rows, fill) in enumerate(((texts, of_texts), (rare, of_words))):
            add = lambda sums: [{"sums": np.sum(sums, axis=0).ravel().tolist()}] if sums else []
            found = _per_task(rows, shared, fill, list, "sums array<double>", add).collect()
            if found:
                sums = np.sum([r.sums for r in found], axis=0).reshape(GATES, -1)
                steep, curved = sums[:, :CONTEXTS], sums[:, CONTEXTS:].reshape(GATES, CONTEXTS, CONTEXTS)
                # Gates that hardly occur keep their weights.
                mixer.weights[letters] -= np.linalg.solve(curved + 10 * np.eye(CONTEXTS), steep[..., None])[..., 0].astype(np.float32)


def score_texts(texts: DataFrame, id_col: str, text_col: str, teaches: Column) -> DataFrame:
    """``id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte`` of every whole text.

    The model learns from the rows for which ``teaches`` is true. ``score`` is its log10 probability of a text's words and end,
    ``base_score`` that of single words by their training counts, smoothed by 0.1; ``n_known`` tokens occur in training,
    which has ``train_tokens``. NULL counts as an empty text; repeated ids stay repeated. Counts of rare words come from a join, in which no
    word can be hot. A task holds about 100 bytes for each word of its longest text.
    """
    spark = texts.sparkSession
    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(teaches, F.lit(False)).alias("teaches"),
                        (F.pmod(F.xxhash64(id_col), F.lit(MIXER_SHARE)) == 0).alias("for_mixer"))
    folder = new_run_dir(spark, "language-model")
    count_words(rows).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    n_tokens, n_distinct, n_once = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0),
                                             F.count_if(F.col("count") == 1)).first()
    is_frequent = (F.col("count") >= max(LEAST_COUNT, n_tokens / FREQUENT)) | (F.col("word") == "")
    frequent = [tuple(r) for r in words.where(is_frequent).orderBy(F.desc("count"), "word").collect()]
    coder = Coder(frequent or [("", 0)], n_tokens, n_distinct, n_once)
    rare = words.where(~is_frequent)
    model = _train(rows.where("teaches"), rare.where("count > 0"), coder)
    scored = _score_codes(rows, model, f"{folder}/scores")
    spelled = _spell_words(rare, model)
    found = (scored.select("row", F.explode("rare").alias("r")).select("row", "r.word", "r.times").join(spelled, "word")
             .groupBy("row").agg(*[F.sum(F.col("times") * F.col(c)).alias(f"rare_{c}") for c in ("known", "base", "score")]))
    total = lambda own, more: F.col(own) + F.coalesce(more, F.lit(0))
    return scored.join(found, "row", "left").select(
        "id", "n_tokens", total("n_known", "rare_known").alias("n_known"), F.lit(n_tokens).cast("bigint").alias("train_tokens"),
        total("base_score", "rare_base").alias("base_score"), total("score", "rare_score").alias("score"), "n_bytes").withColumn(
            "bits_per_byte", -F.col("score") * float(np.log2(10)) / F.col("n_bytes")).drop("n_bytes")


def _train(texts: DataFrame, rare: DataFrame, coder: Coder) -> Mixer:
    learns = F.pmod(F.xxhash64("word"), F.lit(MIXER_SHARE)) == 0
    tables = _fill_tables(texts.where("NOT for_mixer").select("text"), rare.where(~learns), texts.sparkSession.sparkContext.broadcast(coder))
    mixer = Mixer(coder, tables, np.full((2, GATES, CONTEXTS), 0.4, np.float32))
    _learn_weights(texts.where("for_mixer").select("text"), rare.where(learns), mixer)
    return mixer


def _score_codes(rows: DataFrame, model: Mixer, folder: str) -> DataFrame:
    """What the frequent words, escapes and end of each text add to its scores, and its rare words."""
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(model)
    names = ["n_tokens", "n_known", "base_score", "score", "n_bytes"]
    kinds = ["bigint", "bigint", "double", "double", "bigint"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = shared.value
        for batch, texts in _text_groups(batches, 1):
            scores, ids = mixer.score(texts)
            starts = _starts(texts)
            rare = np.nonzero(ids == ESCAPE)[0]
            cuts = np.searchsorted(rare, [*starts, len(ids)]).tolist()
            found = [Counter([text[k] for k in (rare[a:b] - start).tolist()])
                     for text, start, a, b in zip(texts, starts, cuts, cuts[1:], strict=False)]
            flat = pa.StructArray.from_arrays([pa.array([w for f in found for w in f], pa.binary()).cast(pa.string()),
                                               pa.array([n for f in found for n in f.values()], pa.int32())], ["word", "times"])
            known = (ids != ESCAPE) & (mixer.coder.n_tokens > 0)
            columns = [np.diff(starts, append=len(ids)), np.add.reduceat(known.astype(np.int64), starts),
                       np.add.reduceat(mixer.coder.base[ids], starts), scores / np.log(10),
                       np.array([sum(map(len, text)) + len(text) for text in texts])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns),
                 pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), flat)],
                names=["id", *names, "rare"])

    kind = rows.select("id", *[F.lit(0).cast(k).alias(n) for n, k in zip(names, kinds, strict=True)],
                       F.expr("array(named_struct('word', '', 'times', 0))").alias("rare")).schema
    rows.select("id", "text").mapInArrow(run, kind).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def _spell_words(rare: DataFrame, model: Mixer) -> DataFrame:
    """``word, known, base, score``: what one occurrence of a rare word adds to a text's scores."""
    shared = rare.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = shared.value
        for batch in slices(batches, 1 << 12):
            count = batch.column(1).to_numpy()
            spelled = mixer.spell([w.encode("utf-8") for w in batch.column(0).to_pylist()]) + np.log(mixer.coder.new_share)
            with np.errstate(divide="ignore"):  # a word that training lacks is never recalled
                recalled = np.log((1 - mixer.coder.new_share) * count / max(1, mixer.coder.n_rare))
            score = np.logaddexp(recalled, spelled) / np.log(10)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((count > 0).astype(np.int64)), pa.array(
                np.log10((count + SMOOTHING) / mixer.coder.base_total)), pa.array(score)], names=["word", "known", "base", "score"])

    return rare.select("word", "count").mapInArrow(run, "word string, known bigint, base double, score double")
