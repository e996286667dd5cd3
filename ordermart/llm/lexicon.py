"""Byte-pair encoding through a minimal acyclic transducer of frequent words.

The corpus's most frequent chunks (a word with the white space before it) are
compiled into an automaton that shares prefixes and suffixes. Numbers on its
edges add up to a chunk's row in a table of ready-made token ids. The automaton
is a file of integers that every task maps into memory. Chunks it does not hold
are merged exactly by the tokenizers library. Decoding joins the bytes that the
vocabulary gives for each id.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tokens import chunk_codes, encoder
from ordermart.llm.words import map_texts, parts

FREQUENT = 30_000


def compile_automaton(words: list[bytes]) -> np.ndarray:
    """Edges (state * 256 + byte, target, number), sorted; the first row names the start state.

    ``words`` are sorted and distinct. The numbers on a word's path add up to
    its position in ``words``. A word ends on an edge with byte 0xFF, which
    UTF-8 never uses.
    """
    states: dict[tuple, tuple[int, int]] = {(): (0, 1)}  # a state's edges: its number, words below it
    open_edges: list[list[tuple[int, int, int]]] = [[]]  # of the states along the current word
    before = b""

    def settle(depth: int) -> None:
        """Close the states deeper than ``depth``; equal ones become one."""
        while len(open_edges) - 1 > depth:
            edges = tuple(open_edges.pop())
            below = sum(e[2] for e in edges) if edges else 1
            state = states.setdefault(edges, (len(states), below))
            open_edges[-1].append((before[len(open_edges) - 1], *state))

    for word in (w + b"\xff" for w in words):
        settle(len(os.path.commonprefix([before, word])))
        open_edges += [[] for _ in range(len(word) + 1 - len(open_edges))]
        before = word
    settle(0)
    start = states.setdefault(tuple(open_edges[0]), (len(states), len(words)))[0]
    rows = []
    for edges, (state, _) in states.items():
        skipped = 0
        for byte, target, below in edges:
            rows.append((state * 256 + byte, target, skipped))
            skipped += below
    return np.array([(start, 0, 0), *sorted(rows)], np.int64)


def look_up(automaton: np.ndarray, words: list[bytes]) -> np.ndarray:
    """Position of each word in the compiled list, or -1. All words advance side by side."""
    keys, targets, numbers = automaton[1:, 0], automaton[1:, 1], automaton[1:, 2]
    found = np.full(len(words), -1)
    if not len(keys) or not words:
        return found
    data = np.frombuffer(b"\xff".join(words) + b"\xff", np.uint8)
    at = np.concatenate([[0], np.cumsum([len(w) + 1 for w in words])[:-1]])
    alive, state, total = np.arange(len(words)), np.full(len(words), automaton[0, 0]), np.zeros(len(words), np.int64)
    while len(alive):
        byte = data[at]
        edge = np.minimum(np.searchsorted(keys, state * 256 + byte), len(keys) - 1)
        known = keys[edge] == state * 256 + byte
        total = total + numbers[edge]
        ended = known & (byte == 0xFF)
        found[alive[ended]] = total[ended]
        on = known & ~ended
        alive, state, total, at = alive[on], targets[edge[on]], total[on], at[on] + 1
    return found


def frequent_chunks(docs: DataFrame, limit: int = FREQUENT) -> list[bytes]:
    """The most frequent chunks over all documents, sorted."""
    def count(batches):
        for batch in (part for whole in batches for part in parts(whole, 0)):
            codes, _, chunks = chunk_codes(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(chunks, pa.string()), pa.array(np.bincount(codes, minlength=len(chunks)))], ["chunk", "n"])

    counted = docs.select("text").where("text is not null").mapInArrow(count, "chunk string, n bigint")
    top = counted.groupBy("chunk").agg(F.sum("n").alias("n")).where("n > 0").orderBy(F.desc("n"), "chunk").limit(limit)
    return sorted(r.chunk.encode() for r in top.collect())


def _byte_values() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Encodes distinct chunks and turns ids back into bytes."""

    def __init__(self, definition: str, automaton: np.ndarray, words: list[bytes]):
        self.merge, self.automaton = encoder(definition), automaton
        self.ids, self.at = self.merge.encode([w.decode() for w in words])
        values = _byte_values()
        vocabulary = self.merge.tokenizer.get_vocab(with_added_tokens=True)
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes[i] = bytes(values[c] for c in token) if all(c in values for c in token) else token.encode()

    def encode(self, chunks: list[str]) -> list[list[int]]:
        rows = look_up(self.automaton, [c.encode() for c in chunks])
        new = np.flatnonzero(rows < 0)
        ids, at = self.merge.encode([chunks[i] for i in new])
        out = [None] * len(chunks)
        for i, k in enumerate(new):
            out[k] = ids[at[i]:at[i + 1]].tolist()
        for k in np.flatnonzero(rows >= 0):
            out[k] = self.ids[self.at[rows[k]]:self.at[rows[k] + 1]].tolist()
        return out


def encode_and_decode(docs: DataFrame, definition: str) -> DataFrame:
    """doc_id, n_tokens and SHA-256 digests of the ids and of the text decoded from them.

    Null texts count as empty. Ids are written in decimal, joined by commas.
    ``definition`` is the text of a byte-level BPE's JSON file.
    """
    context = docs.sparkSession.sparkContext
    words = frequent_chunks(docs)
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="lexicon-")), name)
    np.save(path, compile_automaton(words))
    context.addFile(path)
    sent = context.broadcast((definition, words))
    codec: list[Codec] = []

    def digests(texts: pa.Array) -> list:
        if not codec:
            codec.append(Codec(sent.value[0], np.load(SparkFiles.get(name), mmap_mode="r"), sent.value[1]))
        codes, bounds, chunks = chunk_codes(texts)
        ids = codec[0].encode(chunks)
        written = [",".join(map(str, x)).encode() for x in ids]
        decoded = [b"".join(map(codec[0].bytes.__getitem__, x)) for x in ids]
        sums = np.concatenate([[0], np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))[codes])]).astype(np.int64)
        own = [codes[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
        return [sums[bounds[1:]] - sums[bounds[:-1]],
                [hashlib.sha256(b",".join(map(written.__getitem__, c))).hexdigest() for c in own],
                [hashlib.sha256(b"".join(map(decoded.__getitem__, c)).decode("utf-8", "replace").encode()).hexdigest() for c in own]]

    return map_texts(docs, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", digests)
