"""Format conversations into training strings by columnar byte assembly.

A turn is written as ``<|start|>role<|message|>text<|end|>``.  Control strings
inside roles and texts get a backslash after their first character, and
backslashes are doubled, so no text can end a turn and every text can be read
back.

Conversations are formatted a batch of turns at a time.  numpy computes the
length of every segment, their cumulative offsets and the scatter indices of
the bytes, and headers and contents are copied into one preallocated buffer,
which becomes the string column without another copy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import whole_text

START, MESSAGE, STOP = "<|start|>", "<|message|>", "<|end|>"
#: The first character of a control string, of this template or of other common ones.
_CONTROL = r"[<\[](?=\|[A-Za-z0-9_]*\|>|/?s>|</?SYS>>|/?INST\])"
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(MESSAGE) + "(.*?)" + re.escape(STOP), re.DOTALL)

FORMATTED = "formatted string, n_turns bigint, loss array<struct<start:bigint,end:bigint>>"
TURNS = "array<struct<role:string,text:string>>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, "$0\\\\")


def unescaped(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and the data of a string array without nulls."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return offsets, np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)


def _copy(out: np.ndarray, at: np.ndarray, column: pa.Array) -> None:
    """Scatter the column's values to the given places."""
    offsets, data = _bytes(column)
    shift = np.repeat(at - offsets[:-1], np.diff(offsets))
    source = np.arange(offsets[0], offsets[-1])
    out[source + shift] = data[source]


def assemble(turns: pa.Table, key: str, loss_role: str) -> pa.RecordBatch:
    """Format whole conversations, whose turns are neighbours and in order."""
    turns = turns.combine_chunks()
    keys = turns[key].chunk(0)
    role, text = turns["role"].chunk(0), turns["text"].chunk(0)
    marks = [np.frombuffer(mark.encode(), dtype=np.uint8) for mark in (START, MESSAGE, STOP)]
    n = len(turns)
    lengths = np.empty((n, 5), dtype=np.int64)
    lengths[:, 0::2] = [len(mark) for mark in marks]
    lengths[:, 1], lengths[:, 3] = np.diff(_bytes(role)[0]), np.diff(_bytes(text)[0])
    ends = np.cumsum(lengths).reshape(n, 5)
    starts = ends - lengths
    out = np.empty(ends[-1, -1], dtype=np.uint8)
    for mark, at in zip(marks, (0, 2, 4)):
        out[starts[:, at, None] + np.arange(len(mark))] = mark
    _copy(out, starts[:, 1], role)
    _copy(out, starts[:, 3], text)

    first = np.flatnonzero(_changes(keys))
    bounds = np.append(starts[first, 0], len(out))
    strings = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(out)).cast(pa.string())
    # Continuation bytes of UTF-8 are no characters of their own.
    chars = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    n_turns = np.diff(np.append(first, n))
    trained = pc.equal(role, loss_role).to_numpy(zero_copy_only=False)
    origin = np.repeat(chars[starts[first, 0]], n_turns)
    spans = pa.StructArray.from_arrays(
        [pa.array((chars[side[:, 3]] - origin)[trained]) for side in (starts, ends)], names=["start", "end"]
    )
    per_conversation = np.concatenate([[0], np.cumsum(trained)])[np.append(first, n)]
    loss = pa.ListArray.from_arrays(pa.array(per_conversation, pa.int32()), spans)
    return pa.RecordBatch.from_arrays(
        [keys.take(pa.array(first)), strings, pa.array(n_turns), loss], names=[key, "formatted", "n_turns", "loss"]
    )


def _changes(keys: pa.Array) -> np.ndarray:
    """True where a value differs from the one before; nulls are equal."""
    codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
    return np.concatenate([[True], codes[1:] != codes[:-1]])


def format_conversations(
    turns: DataFrame,
    key: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    loss_role: str = "assistant",
) -> DataFrame:
    """One training string per conversation, its turns in order.

    Returns the key, ``formatted``, ``n_turns`` and ``loss``, the character
    ranges of ``formatted`` that hold the texts of ``loss_role``.  Null roles
    and texts count as empty.  Turns with the same number are ordered by role
    and text, a null number comes first, and repeated turns are all written.
    A conversation is one string and so has to fit into one task.
    """
    ordered = (
        turns.select(
            F.col(key), F.col(turn_col).alias("turn"), escaped(whole_text(role_col)).alias("role"), escaped(whole_text(text_col)).alias("text")
        )
        .repartition(key)
        .sortWithinPartitions(key, "turn", "role", "text")
        .drop("turn")
    )

    def assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last conversation of a batch may go on in the next one.
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            last = int(np.flatnonzero(_changes(batch[key]))[-1])
            if waiting and batch[key][0] != waiting[-1][key][-1]:
                yield assemble(pa.Table.from_batches(waiting), key, loss_role)
                waiting = []
            if last:
                yield assemble(pa.Table.from_batches([*waiting, batch.slice(0, last)]), key, loss_role)
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield assemble(pa.Table.from_batches(waiting), key, loss_role)

    return ordered.mapInArrow(assembled, f"`{key}` {turns.schema[key].dataType.simpleString()}, {FORMATTED}")


def parsed_turns(formatted: Column) -> Column:
    """The roles and texts that a training string was made of."""

    @F.pandas_udf(TURNS)
    def turns(strings: pd.Series) -> pd.Series:
        return strings.map(lambda s: [{"role": unescaped(r), "text": unescaped(t)} for r, t in _TURN.findall(s)])

    return turns(formatted)


def loss_text(formatted: Column, loss: Column) -> Column:
    """The unescaped text under the loss ranges, with nothing between them."""

    @F.pandas_udf("string")
    def under(strings: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series(
            ["".join(unescaped(s[x["start"] : x["end"]]) for x in ranges) for s, ranges in zip(strings, spans)], dtype=object
        )

    return under(formatted, loss)
