"""Text quality by ordinal regression on graded ratings.

One set of weights over hashed text features gives every text a score, and
ordered thresholds turn it into the probabilities of all grades: a text is of
grade ``k`` or more with probability sigmoid(score - threshold[k]). Features
are the different words of a text, their first letters (word stems), what
surrounds their letters (marks, capitals) and how often a word repeats the
one before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.llm.arrow import slices

FEATURE_BITS = 20
# Rated texts used for fitting, taken by the order of a hash of their ids; they are
# gathered by the driver as lists of feature numbers.
TRAINING_TEXTS = 8_000
# A feature must occur in this many of them to get a weight.
LEAST_TEXTS = 4
# It must tell lower from higher grades by this many standard errors.
LEAST_CONTRAST = 5.0
ROUNDS = 200
STEP = 0.1
PENALTY = 0.002
REMEMBERED_WORDS = 300_000


def _number(kind: str, value: str) -> int:
    return zlib.crc32(f"{kind} {value}".encode()) & ((1 << FEATURE_BITS) - 1)


def word_features(word: str) -> tuple[int, ...]:
    low = word.lower()
    letters = low.strip("".join(c for c in set(low) if not c.isalnum()))
    marks = "".join(c for c in word if not c.isalnum())[:3]
    capitals = len(word) > 2 and word == word.upper() != low
    return (_number("word", letters), *(_number("stem", letters[:n]) for n in (4, 5, 6) if len(letters) > n),
            _number("marks", marks), *([_number("capitals", marks)] if capitals else []))


class FeatureReader:
    """Feature numbers of texts; remembers those of recent words.

    With ``wanted`` given, only these numbers are reported.
    """

    def __init__(self, wanted: frozenset[int] | None = None) -> None:
        self.wanted = wanted
        self.known: dict[str, tuple[int, ...]] = {}

    def learn(self, word: str) -> tuple[int, ...]:
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        found = word_features(word)
        if self.wanted is not None:
            found = tuple(f for f in found if f in self.wanted)
        self.known[word] = found
        return found

    def read(self, text: str) -> list[int]:
        words = text.split()
        known, learn = self.known, self.learn
        features: set[int] = set()
        for word in set(words):
            found = known.get(word)
            features.update(learn(word) if found is None else found)
        repeats = sum(map(eq, words, words[1:]))
        features.update(_number("repeats", str(n)) for n in range((100 * repeats // max(1, len(words))).bit_length()))
        if self.wanted is not None:
            features &= self.wanted
        return sorted(features)


@dataclass(frozen=True)
class GradeModel:
    """``weights`` by feature number; ``thresholds[k]`` separates grade k from k + 1."""

    weights: dict[int, float]
    thresholds: tuple[float, ...]

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Probability of grade 1 or more, 2 or more, and so on, one column each."""
        return 1 / (1 + np.exp(np.clip(np.asarray(self.thresholds) - scores[:, None], -50, 50)))


def _contrast(row: np.ndarray, column: np.ndarray, counts: np.ndarray, y: np.ndarray, n_grades: int) -> np.ndarray:
    """How far each feature's share differs between lower and higher grades, in standard errors."""
    most = np.zeros(len(counts))
    share = counts / len(y)
    for k in range(n_grades - 1):
        high = y > k
        n = high.sum()
        if 0 < n < len(y):
            above = np.bincount(column[high[row]], minlength=len(counts))
            gap = np.abs(above / n - (counts - above) / (len(y) - n))
            spread = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n + 1 / (len(y) - n)))
            most = np.maximum(most, gap / spread)
    return most


def fit(features: list[list[int]], grades: list[int], n_grades: int) -> GradeModel:
    """Maximum likelihood with a quadratic penalty on the weights, by gradient steps.

    Grades without any example keep the place of the nearest lower threshold.
    """
    if not features:
        return GradeModel({}, tuple(float(k) for k in range(n_grades - 1)))
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    numbers, column, counts = np.unique(np.concatenate([np.asarray(f, np.int64) for f in features]),
                                        return_inverse=True, return_counts=True)
    common = (counts >= LEAST_TEXTS) & (_contrast(row, column, counts, np.asarray(grades), n_grades) >= LEAST_CONTRAST)
    row, column = row[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    numbers = numbers[common]
    y = np.asarray(grades)
    # Weights start at 0 and thresholds at the shares of the grades.
    above = np.array([((y > k).sum() + 0.5) / (len(y) + 1) for k in range(n_grades - 1)])
    cut = -np.log(above / (1 - above))
    w = np.zeros(len(numbers))
    size_w, size_cut = np.full(len(w), 1e-8), np.full(len(cut), 1e-8)
    at_least = np.concatenate((np.ones((len(y), 1)), np.zeros((len(y), n_grades))), axis=1)
    pick = np.arange(len(y))
    for _ in range(ROUNDS):
        score = np.bincount(row, w[column], minlength=len(y))
        at_least[:, 1:n_grades] = 1 / (1 + np.exp(np.clip(cut - score[:, None], -50, 50)))
        low, high = at_least[pick, y], at_least[pick, y + 1]
        chance = np.maximum(low - high, 1e-12)
        slope_low, slope_high = low * (1 - low), high * (1 - high)
        by_score = -(slope_low - slope_high) / chance
        by_cut = np.array([(-(slope_high / chance)[y == k]).sum() + (slope_low / chance)[y == k + 1].sum()
                           for k in range(n_grades - 1)])
        grad_w = np.bincount(column, by_score[row], minlength=len(w)) / len(y) + PENALTY * w / len(y) ** 0.5
        grad_cut = by_cut / len(y)
        size_w += grad_w ** 2
        size_cut += grad_cut ** 2
        w -= STEP * grad_w / np.sqrt(size_w)
        cut = np.maximum.accumulate(cut - STEP * grad_cut / np.sqrt(size_cut))
    kept = np.abs(w) > 1e-3
    return GradeModel(dict(zip(numbers[kept].tolist(), w[kept].tolist(), strict=True)), tuple(cut.tolist()))


def train(docs: DataFrame, ratings: DataFrame, id_col: str, text_col: str, n_grades: int,
          training_texts: int = TRAINING_TEXTS) -> GradeModel:
    """Fit on at most ``training_texts`` rated documents.

    ``ratings`` holds ``id, grade`` with grades from 0 (worst) to
    ``n_grades - 1``; rows with a NULL are ignored. The ratings are drawn
    first: at most that many small rows, sent to every executor.
    """
    drawn = (ratings.where("id IS NOT NULL AND grade IS NOT NULL").select("id", "grade")
             .join(docs.select(F.col(id_col).alias("id")), "id", "left_semi")
             .orderBy(F.xxhash64("id"), "id", "grade").limit(training_texts))
    rated = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(F.broadcast(drawn), "id").select("id", "grade", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = FeatureReader()
        for batch in slices(batches):
            found = [reader.read(t or "") for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.string()), batch.column(1).cast(pa.int32()), pa.array(found, pa.list_(pa.int32()))],
                names=["id", "grade", "features"])

    table = rated.mapInArrow(run, "id string, grade int, features array<int>").toArrow().sort_by(
        [("id", "ascending"), ("grade", "ascending")])
    features = [x.values.to_numpy() for x in table["features"]]
    return fit(features, table["grade"].to_pylist(), n_grades)


def grade_texts(docs: DataFrame, model: GradeModel, id_col: str, text_col: str, least_grade: int,
                least_chance: float = 0.5) -> DataFrame:
    """``id, expected_grade, chance, selected`` of every document.

    ``chance`` is the probability of ``least_grade`` or better; a document is
    selected when it reaches ``least_chance``. A NULL text counts as empty.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        reader, weight = FeatureReader(frozenset(model.weights)), model.weights.__getitem__
        for batch in slices(batches):
            scores = [sum(map(weight, reader.read(t or ""))) for t in batch.column(1).to_pylist()]
            tails = model.tails(np.array(scores, float))
            chance = tails[:, least_grade - 1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tails.sum(axis=1)), pa.array(chance), pa.array(chance >= least_chance)],
                names=["id", "expected_grade", "chance", "selected"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = rows.select("id", F.lit(0.0).alias("expected_grade"), F.lit(0.0).alias("chance"),
                         F.lit(True).alias("selected")).schema
    return rows.mapInArrow(run, schema)
