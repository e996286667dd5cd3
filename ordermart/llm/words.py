"""Shared text helpers: run numpy code over texts in Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


PART_BYTES = 4_000_000


def parts(batch: pa.RecordBatch, column: int):
    """Slices of a batch with some PART_BYTES of text each, so that memory stays bounded."""
    size = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy().astype(np.int64))
    cuts = np.flatnonzero(np.diff(size // PART_BYTES)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
        if b > a:
            yield batch.slice(a, b - a)


def text_key(text) -> Column:
    """Tells rows with one doc_id but different texts apart; a null text is an empty one."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def map_texts(docs: DataFrame, columns: str, compute) -> DataFrame:
    """``doc_id`` and what ``compute`` returns for each batch of texts.

    ``compute`` takes one Arrow string array without nulls (a null text is an
    empty one) and returns one array or list per entry of ``columns``. Other
    columns of ``docs`` are left out, whatever their names.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, {columns}"

    def run(batches):
        names = [c.split()[0] for c in schema.split(", ")]
        for whole in batches:
            for batch in parts(whole, 1):
                found = compute(batch.column(1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(x if isinstance(x, pa.Array) else pa.array(x) for x in found)], names)

    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return texts.mapInArrow(run, schema)


def split_words(texts: pa.Array, lower: bool = True) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, and where each text's words begin.

    The second array has one more entry than there are texts.
    """
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = parts.flatten()
    full = pc.not_equal(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    offsets = parts.offsets.to_numpy() - parts.offsets[0].as_py()
    return words.filter(full), before[offsets]


def word_codes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words as numbers into a list of distinct words: (codes, bounds, distinct words)."""
    words, bounds = split_words(texts, lower)
    coded = words.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), bounds, coded.dictionary


def ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges [start, end), and which range each is of."""
    counts = np.maximum(ends - starts, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts - starts, counts), owner
