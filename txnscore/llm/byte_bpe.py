"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

The encoding of a prefix of a piece of text ends in exactly one token. Storing
that token for every prefix length is enough to read the encoding off from
the back, and the table of a prefix never changes when bytes follow it: text
can be appended, or changed near its end, by computing only the new entries.

Entry ``i`` is found by trying the tokens that end at byte ``i``. The right
one is compatible with the last token of the prefix before it, meaning that
merging the bytes of both would give back exactly these two tokens.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.llm.arrow import slices
from txnscore.llm.token_counts import WHITE_SPACE

# How a text is cut into pieces that are encoded separately.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# Letters in the sense of that pattern, whatever the version of the character tables: Latin, Greek and Cyrillic ones.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ϵЀ-ҁ"
NEVER = 1 << 40
REMEMBERED_PAIRS = 300_000
REMEMBERED_STEPS = 200_000
# Bytes that remembered chunks, and remembered pieces, may take; longer ones are not kept.
REMEMBERED_BYTES = 40 << 20
LONGEST_REMEMBERED = 64


class Memory(dict):
    """Packed ids by text, within :data:`REMEMBERED_BYTES`.

    Everything can be read until :meth:`settle`, which then forgets long texts, and all if there are too many.
    """

    held = 0

    def settle(self, added: dict[str, bytes]) -> None:
        for text, ids in added.items():
            if len(text) > LONGEST_REMEMBERED:
                del self[text]
            else:
                # Objects and their place in the table take some 200 bytes besides their content.
                self.held += 200 + 2 * len(text) + len(ids)
        if self.held > REMEMBERED_BYTES:
            self.clear()
            self.held = 0


def read_ranks(rank_lines: bytes) -> dict[bytes, int]:
    rows = (line.split() for line in rank_lines.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in rows}


class PrefixEncoder:
    """Encodes by the ranks of a ``.tiktoken`` file; ids are the ranks themselves."""

    def __init__(self, rank_lines: bytes, split_pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = read_ranks(rank_lines)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.lengths = {rank: len(token) for token, rank in self.ranks.items()}
        self.single = [self.ranks.get(bytes([byte])) for byte in range(256)]
        strict = split_pattern.replace(r"[^\s", f"[^{WHITE_SPACE}").replace(r"\s", f"[{WHITE_SPACE}]")
        self.pieces = regex.compile(strict.replace(r"\S", f"[^{WHITE_SPACE}]"))
        # A piece never crosses from text into white space, so these chunks are independent.
        chunks = f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+"
        # Plain words, by far the most frequent pieces, are chunks of their own where the pattern cuts around them.
        sample = [" word", ",", " word", ".", "\n", "word", ";", "\n", "word", ":", " word", "!", " word", "?", " word", " word"]
        self.keeps_words = self.pieces.findall("".join(sample)) == sample
        if self.keeps_words:
            chunks = f" ?[{LETTERS}]+(?=[ \n,.;:!?])|\n(?=[{LETTERS}])|{chunks}"
        self.chunks, self.word = re.compile(chunks), re.compile(f" ?[{LETTERS}]+")
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.left_edges: dict[int, list[tuple[int, int]]] = {}
        self.right_edges: dict[int, list[tuple[int, int]]] = {}
        self.compatible_pairs: dict[int, bool] = {}
        self.known, self.known_pieces = Memory(), Memory()
        # Every beginning of a token that merging reaches, and its number.
        self.beginnings = [b""]
        self.numbers = {b"": 0}
        for token, rank in self.ranks.items():
            if self.split_token(rank) != (-1, -1):
                for end in range(len(token), 0, -1):
                    if token[:end] in self.numbers:
                        break
                    self.numbers[token[:end]] = len(self.beginnings)
                    self.beginnings.append(token[:end])
        self.steps: dict[int, tuple[int, tuple[tuple[int, int], ...]]] = {}

    def split_token(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte.

        A token that merging never reaches has no halves either and is marked
        by ``(-1, -1)``.
        """
        if token not in self.halves:
            parts = [bytes([b]) for b in self.tokens[token]]
            while len(parts) > 2:
                merged = [self.ranks.get(a + b, NEVER) for a, b in pairwise(parts)]
                best = min(merged)
                if best >= token:
                    break
                at = merged.index(best)
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            reached = len(parts) == 2 and all(p in self.ranks for p in parts)
            self.halves[token] = (None if len(parts) == 1 else
                                  (self.ranks[parts[0]], self.ranks[parts[1]]) if reached else (-1, -1))
        return self.halves[token]

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens on one edge of ``token`` while it is built, from the single byte up.

        Each comes with the rank of the merge that uses it up.
        """
        edges = self.right_edges if side else self.left_edges
        if token not in edges:
            out, part, until = [], token, NEVER
            while True:
                out.append((part, until))
                halves = self.split_token(part)
                if halves is None:
                    break
                part, until = halves[side], part
            edges[token] = out[::-1]
        return edges[token]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the bytes of both tokens, merged together, give these two tokens."""
        a, b = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        answer = True
        while True:
            (p, p_until), (q, q_until) = a[i], b[j]
            across = self.ranks.get(self.tokens[p] + self.tokens[q], NEVER)
            # Equal ranks merge from left to right: inside the left token first.
            if across < p_until and across <= q_until and across != NEVER:
                answer = False
                break
            if p_until == q_until == NEVER:
                break
            if p_until <= q_until:
                i += 1
            else:
                j += 1
        if len(self.compatible_pairs) >= REMEMBERED_PAIRS:
            self.compatible_pairs.clear()
        self.compatible_pairs[left << 20 | right] = answer
        return answer

    def step(self, number: int, byte: int) -> tuple[int, tuple[tuple[int, int], ...]]:
        """What ends at ``byte`` after text that ends with the beginning ``number`` (and with no longer one).

        Gives the longest beginning that ends here, and the tokens of two or more bytes that do, as
        (token, length) from long to short.
        """
        text = self.beginnings[number] + bytes([byte])
        while text not in self.numbers:
            text = text[1:]
        ends = ((self.ranks.get(text[at:]), len(text) - at) for at in range(len(text) - 1))
        found = self.numbers[text], tuple((token, length) for token, length in ends
                                          if token is not None and self.split_token(token) != (-1, -1))
        if len(self.steps) >= REMEMBERED_STEPS:
            self.steps.clear()
        self.steps[number << 8 | byte] = found
        return found

    def extend(self, piece: bytes, last: list[int]) -> list[int]:
        """Complete the table of last tokens for all prefixes of ``piece``.

        ``last`` holds the entries of a prefix that is already known (``[]`` to
        start afresh; cut it at the first changed byte after an edit). An entry is
        the token and, above its 20 bits, the number of the longest beginning of
        a token that the prefix ends with.
        """
        steps, checked = self.steps, self.compatible_pairs
        number = last[-1] >> 20 if last else 0
        for at in range(len(last), len(piece)):
            byte = piece[at]
            number, ending = steps.get(number << 8 | byte) or self.step(number, byte)
            for token, length in ending:
                if length > at:
                    break
                pair = (last[at - length] & 0xFFFFF) << 20 | token
                fits = checked.get(pair)
                if self.compatible(pair >> 20, token) if fits is None else fits:
                    break
            else:
                token = self.single[byte]
            last.append(number << 20 | token)
        return last

    def read_off(self, last: list[int]) -> list[int]:
        """The encoding that a table of last tokens stands for."""
        ids, at, lengths = [], len(last), self.lengths
        while at:
            token = last[at - 1] & 0xFFFFF
            ids.append(token)
            at -= lengths[token]
        ids.reverse()
        return ids

    def encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """The packed ids of each piece.

        Taken in alphabetical order, a piece mostly starts like the one before
        it and keeps that part of its table.
        """
        found = {}
        before, last = b"", []
        for text in sorted(pieces):
            piece = text.encode("utf-8")
            whole = self.ranks.get(piece)
            if whole is None:
                shared = 0
                for a, b in zip(before, piece, strict=False):
                    if a != b:
                        break
                    shared += 1
                before, last = piece, self.extend(piece, last[:shared])
                found[text] = array("i", self.read_off(last)).tobytes()
            else:
                found[text] = array("i", (whole,)).tobytes()
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed 32-bit integers."""
        cut = [self.chunks.findall(text) for text in texts]
        fresh = set().union(*cut).difference(self.known)
        words = set(filter(self.word.fullmatch, fresh)) if self.keeps_words else set()
        chunks = {chunk: self.pieces.findall(chunk) for chunk in fresh.difference(words)}
        pieces = self.encode_pieces(set().union(*chunks.values()).difference(self.known_pieces))
        self.known_pieces.update(pieces)
        ids_of = self.known_pieces.__getitem__
        new = self.encode_pieces(words)
        new.update((chunk, b"".join(map(ids_of, parts))) for chunk, parts in chunks.items())
        self.known.update(new)
        packed = [b"".join(map(self.known.__getitem__, chunks)) for chunks in cut]
        self.known_pieces.settle(pieces)
        self.known.settle(new)
        return packed


@lru_cache(maxsize=2)
def _encoder(rank_lines: bytes, split_pattern: str) -> PrefixEncoder:
    return PrefixEncoder(rank_lines, split_pattern)


@lru_cache(maxsize=2)
def _tokens(rank_lines: bytes) -> pa.Array:
    """The bytes of every token, at the place that its id names."""
    tokens = {rank: token for token, rank in read_ranks(rank_lines).items()}
    return pa.array([tokens.get(i) for i in range(max(tokens, default=-1) + 1)], pa.binary())


def join_tokens(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The bytes that each list of ids stands for; an unknown id is an error."""
    ends = np.concatenate(([0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())))
    pieces = tokens.take(ids.flatten())
    if pieces.null_count:
        raise ValueError("unknown token id")
    # The pieces already lie one after the other, so texts only need their own limits.
    _, offsets, content = pieces.buffers()
    limits = np.frombuffer(offsets, np.int32, len(pieces) + 1)[ends] if len(pieces) else np.zeros(len(ends), np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(limits.tobytes()), content or pa.py_buffer(b"")])


def _rank_lines(df: DataFrame, rank_file: str):
    with open(rank_file, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(texts: DataFrame, id_col: str, text_col: str, rank_file: str,
                 split_pattern: str = SPLIT_PATTERN) -> DataFrame:
    """One row per text: its id (named ``id_col``) and ``token_ids array<int>``.

    Whole texts are encoded without special tokens; NULL counts as empty.
    """
    lines = _rank_lines(texts, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(lines.value, split_pattern)
        for batch in slices(batches, 1024):
            packed = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=[id_col, "token_ids"])

    rows = texts.select(F.col(id_col), F.col(text_col).alias("text"))
    schema = rows.select(id_col, F.array(F.lit(0)).alias("token_ids")).schema
    return rows.mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with ``decoded binary``, the bytes that each row's ``token_ids`` stand for.

    NULL ids give no bytes; an unknown id fails the job.
    """
    lines = _rank_lines(encoded, rank_file)
    at = encoded.columns.index("token_ids")
    columns = encoded.drop("decoded").columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(lines.value)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, join_tokens(batch.column(at), tokens)],
                                             names=[*columns, "decoded"])

    schema = encoded.select("*", F.lit(b"").alias("decoded")).schema
    return encoded.drop("decoded").mapInArrow(run, schema)
