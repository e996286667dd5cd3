"""Conversations as training text with a loss mask, assembled byte by byte in columns.

A turn is ``[INST] role``, a line break, its text and ``[/INST]``; an assistant's
turn ends with ``</s>`` instead. Control strings inside roles and texts get a
backslash after their first character, one more than they had, so reading back
is exact. The lengths of all segments and their running sums give every
segment's place, and numpy scatters headers and texts, column by column, into one
buffer that becomes an Arrow column. No conversation is put together by itself.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST] ", "[/INST]", "</s>"
CONTROL = r"([\[<])(\\*)(/?INST\]|/?s>)"
ESCAPED = re.compile(r"([\[<])\\(\\*)(?=/?INST\]|/?s>)")
TURN = re.compile(r"\[INST\] ([^\n]*)\n(.*?)(?:\[/INST\]|</s>)", re.DOTALL)
BATCH_BYTES = 16_000_000  # of text put together at once, unless one conversation is longer
COPIED_BYTES = 1_000_000  # whose places are held at once


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, CONTROL, r"\1\2\\\3")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def _role_lines(roles: pa.Array) -> pa.Array:
    return escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def _role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def scatter(target: np.ndarray, starts: np.ndarray, strings: pa.Array) -> None:
    """Copies each string's bytes into ``target``, from its start on."""
    strings = strings.cast(pa.large_string())
    if not len(strings) or not strings.buffers()[2]:
        return
    own = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset:strings.offset + len(strings) + 1]
    data, moved = np.frombuffer(strings.buffers()[2], np.uint8), starts - own[:-1]
    for begin in range(own[0], own[-1], COPIED_BYTES):
        end = min(begin + COPIED_BYTES, own[-1])
        a, b = np.searchsorted(own, begin, "right") - 1, np.searchsorted(own, end)
        counts = np.diff(np.clip(own[a:b + 1], begin, end))
        target[np.arange(begin, end) + np.repeat(moved[a:b], counts)] = data[begin:end]


def assemble(roles: pa.Array, texts: pa.Array, bounds: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Formatted conversations and their loss spans; ``bounds`` are where each one's turns begin, and the end."""
    answers = pc.equal(roles, "assistant")
    segments = [pa.array([OPEN]).take(pa.array(np.zeros(len(roles), np.int64))), _role_lines(roles),
                pa.array(["\n"]).take(pa.array(np.zeros(len(roles), np.int64))), escape(texts), pc.if_else(answers, END, CLOSE)]

    def places(length) -> np.ndarray:
        """Start of each turn's segments, one column each, and at last the end of all."""
        return np.concatenate([[0], np.cumsum(np.column_stack([length(s).to_numpy() for s in segments]), dtype=np.int64)])

    at = places(pc.binary_length)
    target = np.empty(at[-1], np.uint8)
    for k, strings in enumerate(segments):
        scatter(target, at[k:-1:len(segments)], strings)
    formatted = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1,
                                      [None, pa.py_buffer(at[bounds * len(segments)]), pa.py_buffer(target)])

    at, marked = places(pc.utf8_length), answers.to_numpy(zero_copy_only=False)
    first = np.repeat(at[bounds[:-1] * len(segments)], np.diff(bounds))
    start, end = at[3:-1:len(segments)], at[4::len(segments)]
    spans = pa.StructArray.from_arrays([pa.array((start - first)[marked]), pa.array((end - start)[marked])], ["start", "length"])
    held = np.concatenate([[0], np.cumsum(marked)])[bounds]
    return formatted.cast(pa.string()), pa.ListArray.from_arrays(pa.array(held, pa.int32()), spans)


def format_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, ``formatted`` and ``loss_spans``, one row per conversation.

    A span is the start and length, in code points, of an assistant's text.
    Null texts and roles count as empty. Turns with equal numbers, null ones
    first, follow in the order of role and text; repeated rows stay. An empty
    table gives no rows.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", *text))).alias("turns"))

    def run(batches):
        for batch in batches:
            turns = batch.column(1).flatten()
            roles, texts = turns.field("role"), turns.field("text")
            bounds = batch.column(1).offsets.to_numpy().astype(np.int64)
            bounds -= bounds[0]
            size = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)])[bounds[1:]]
            cuts = [0, *(np.flatnonzero(np.diff(size // BATCH_BYTES)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts[:-1], cuts[1:]):
                own = slice(bounds[a], bounds[b])
                formatted, spans = assemble(roles[own], texts[own], bounds[a:b + 1] - bounds[a])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), formatted, spans], ["conv_id", "formatted", "loss_spans"])

    return grouped.mapInArrow(run, f"conv_id {id_type}, formatted string, loss_spans array<struct<start:bigint,length:bigint>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted conversation."""
    return [(_role(m[1]), unescape(m[2])) for m in TURN.finditer(formatted)]


def read_loss(formatted: str, spans: list[dict]) -> str:
    """All text under the loss mask, without escapes."""
    return "".join(unescape(formatted[s["start"]:s["start"] + s["length"]]) for s in spans)
