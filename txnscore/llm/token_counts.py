"""Token counts of a word-level byte-pair tokenizer, without producing token ids.

Every word starts as a linked list of byte symbols. A heap yields the adjacent
pair of lowest rank again and again; each merge removes one symbol, so the
count is the number of symbols at the start less the merges made. Words repeat,
so each worker remembers the counts of recent ones.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.llm.arrow import slices

# Unicode White_Space; unlike str.split(), it leaves U+001C to U+001F in words.
WHITE_SPACE = r"\t-\r \x85\xa0  -     　"
REMEMBERED_WORDS = 500_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    kept = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in kept else next(spare)) for b in range(256)]


class MergeCounter:
    """Counts the tokens of texts by the merges of a ``tokenizers`` JSON file.

    The file must describe a byte-level BPE model with a word-end suffix, a
    lower-casing NFC normaliser and a splitting pattern that never keeps white
    space. Its special tokens, where a text contains them, count as one each.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.merges = {}
        for rank, (a, b) in enumerate(spec["model"]["merges"]):
            self.merges[vocab[a] << 20 | vocab[b]] = rank << 20 | vocab[a + b]
        self.inner = [vocab[s] for s in byte_symbols()]
        self.final = [vocab[s + suffix] for s in byte_symbols()]
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.words = regex.compile(f"[^{WHITE_SPACE}]+")
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.known: dict[str, int] = {}

    def merged_length(self, symbols: list[int]) -> int:
        """Symbols left once no adjacent pair can merge; ``symbols`` is used up."""
        n = count = len(symbols)
        merges = self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = []
        for i in range(n - 1):
            merge = merges.get(symbols[i] << 20 | symbols[i + 1])
            if merge is not None:
                heap.append(merge >> 20 << 32 | i)
        heapify(heap)
        while heap:
            entry = heappop(heap)
            i = entry & 0xFFFFFFFF
            j = after[i]
            if symbols[i] < 0 or j >= n:
                continue
            merge = merges.get(symbols[i] << 20 | symbols[j])
            if merge is None or merge >> 20 != entry >> 32:
                continue  # one of the two has merged with another symbol since
            symbols[i], symbols[j] = merge & 0xFFFFF, -1
            count -= 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                merge = merges.get(symbols[i] << 20 | symbols[k])
                if merge is not None:
                    heappush(heap, merge >> 20 << 32 | i)
            h = before[i]
            if h >= 0:
                merge = merges.get(symbols[h] << 20 | symbols[i])
                if merge is not None:
                    heappush(heap, merge >> 20 << 32 | h)
        return count

    def count_word(self, word: str) -> int:
        total = 0
        for piece in self.pieces.findall(word):
            data = piece.encode("utf-8")
            symbols = [self.inner[b] for b in data]
            symbols[-1] = self.final[data[-1]]
            total += self.merged_length(symbols)
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        self.known[word] = total
        return total

    def count(self, text: str) -> int:
        for token in self.special:
            if token in text:
                return sum(map(self.count, text.split(token))) + text.count(token)
        # A capital sigma maps to the same small letter everywhere, also at a word's end.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        known, total = self.known, 0
        for word in self.words.findall(text):
            n = known.get(word)
            total += self.count_word(word) if n is None else n
        return total


@lru_cache(maxsize=2)
def _counter(definition: str) -> MergeCounter:
    return MergeCounter(definition)


def count_tokens(texts: DataFrame, id_col: str, text_col: str, tokenizer_file: str) -> DataFrame:
    """One row per text: its id (named ``id_col``), ``n_bytes`` (UTF-8) and ``n_tokens``.

    Every whole text counts; NULL counts as empty, repeated ids stay repeated.
    ``tokenizer_file`` is read once here and its content sent to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = texts.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition.value)
        for batch in slices(batches):
            counts = [counter.count(t or "") for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                                             names=[id_col, "n_bytes", "n_tokens"])

    rows = texts.select(F.col(id_col), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint").alias("n_bytes"),
                        F.col(text_col).alias("text"))
    schema = rows.select(id_col, "n_bytes", F.lit(0).cast("bigint").alias("n_tokens")).schema
    return rows.mapInArrow(run, schema)
