"""Chat transcripts as training texts, one for each assistant turn.

Every assistant turn becomes an example of its own: all turns before it are
context and only its text is trained on. Turns after the last assistant turn
would be in no example, so such a conversation gets one more, without a
trainable part. A turn is written as ``<|start|>role``, a line break, its text
and ``<|end|>``; strings that a tokenizer could take for control tokens are
broken up by a backslash inside texts, which :func:`read_examples` undoes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.llm.arrow import rows_to_batches, slices

START, END = "<|start|>", "<|end|>"
TRAINED_ROLE = "assistant"
# How control strings begin: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>.
CONTROL = re.compile(r"<(?=[|/<s])|\[(?=/?INST)")


def escape(text: str) -> str:
    return CONTROL.sub(lambda m: m[0] + "\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if "\\" in text else text


def format_turn(role: str, text: str) -> tuple[str, str]:
    """The opening of a turn and its escaped text; a role's line breaks are escaped too."""
    return f"{START}{escape(role).replace(chr(10), chr(92) + chr(10))}\n", escape(text)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of an example."""
    turns = []
    for part in text.split(END)[:-1]:
        role, body = re.match(r"((?:[^\\\n]|\\.)*+)\n(.*)", part.removeprefix(START), re.DOTALL).groups()
        turns.append((unescape(role), unescape(body)))
    return turns


def format_conversation(turns: Iterator[tuple[str, str]]) -> Iterator[tuple[int, str, int, int]]:
    """``example, text, loss_start, loss_end`` for each example of one conversation."""
    context, example, waiting = "", 0, False
    for role, text in turns:
        opening, body = format_turn(role, text)
        start = len(context) + len(opening)
        context += opening + body + END
        waiting = role != TRAINED_ROLE
        if not waiting:
            yield example, context, start, start + len(body)
            example += 1
    if waiting:
        yield example, context, len(context), len(context)


def format_conversations(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv_id, example, text, loss_start, loss_end`` (character positions in ``text``).

    Turns go by ``turn_col``, ties by role and text, NULLs first; repeated rows
    are repeated turns. A NULL role or text counts as empty, and rows without a
    conversation form one together. Turns stream through a task in order, which
    holds one conversation's text at a time: that of its longest example.
    """
    rows = turns.select(
        F.col(conversation_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    schema = pa.schema([("conv_id", pa.int64()), ("example", pa.int64()), ("text", pa.string()),
                        ("loss_start", pa.int64()), ("loss_end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in slices(batches)
                  for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        examples = ((conv_id, *example) for conv_id, group in groupby(stream, lambda r: r[0])
                    for example in format_conversation((role, text) for _, _, role, text in group))
        return rows_to_batches(examples, schema, lambda r: 64 + len(r[2]))

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, "conv_id bigint, example bigint, text string, loss_start bigint, loss_end bigint"))


def read_examples(examples: DataFrame) -> DataFrame:
    """What formatted examples say, read from their text and loss mask alone.

    ``conv_id, example, n_turns, turns_sha256, trained_text, chars``; the digest
    covers role, line break, text and line break of every turn.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("example", pa.int64()), ("n_turns", pa.int64()),
                        ("turns_sha256", pa.string()), ("trained_text", pa.string()), ("chars", pa.int64())])

    def read(row: dict) -> tuple:
        text = row["text"]
        turns = parse_turns(text)
        digest = hashlib.sha256("".join(f"{role}\n{body}\n" for role, body in turns).encode("utf-8"))
        return (row["conv_id"], row["example"], len(turns), digest.hexdigest(),
                unescape(text[row["loss_start"]:row["loss_end"]]), len(text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (read(row) for batch in slices(batches, 16) for row in batch.to_pylist())
        return rows_to_batches(rows, schema, lambda r: 128 + len(r[4]))

    return examples.mapInArrow(run, "conv_id bigint, example bigint, n_turns bigint, turns_sha256 string, "
                                    "trained_text string, chars bigint")


def summarise_conversations(examples: DataFrame) -> DataFrame:
    """One row per conversation, read back from its formatted examples.

    ``n_turns`` and ``turns_sha256`` describe all turns, ``loss_chars`` and
    ``loss_sha256`` the text under the loss masks in order, ``formatted_chars``
    the characters of all examples.
    """
    trained = F.array_join(F.transform(F.array_sort("trained"), lambda x: x["trained_text"]), "")
    return (read_examples(examples).groupBy("conv_id").agg(
        F.max(F.struct("n_turns", "turns_sha256")).alias("all"), F.sum("chars").alias("formatted_chars"),
        F.collect_list(F.struct("example", "trained_text")).alias("trained"))
        .select("conv_id", "all.n_turns", "all.turns_sha256",
                F.char_length(trained).cast("bigint").alias("loss_chars"),
                F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars"))
