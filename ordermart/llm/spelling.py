"""Spelling variants: rare words grouped under the frequent word they resemble.

Words are counted over all texts. Two words are near if one inserted, deleted
or replaced character turns one into the other. Each word's possible edits are
generated and looked up in broadcast Bloom filters, one for each word length,
whose blocks are single 64-bit numbers. Only edits that a filter lets through
are shuffled, to an exact join with the vocabulary, which removes the filter's
false hits. So no pair of words is ever compared.

The filters' size is bounded: with a very large vocabulary they let more false
edits through to the join, and the result stays the same.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = "A-Za-zÀ-ÿ"
ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)])  # of lower-cased words
FILTER_BYTES = 32_000_000  # of all filters together
WORD_BITS = 32  # of filter for each word, while that fits
LONGEST = 64  # words of this length and above share a filter
CHUNK = 100_000  # characters whose edits are looked up at once
HELD_WORDS = 200_000

_numbers = np.random.default_rng(17)
LETTER = _numbers.integers(1, 2 ** 64, 256, dtype=np.uint64)
STEP = 0x9E3779B97F4A7C15
BACK = np.uint64(pow(STEP, -1, 2 ** 64))


def count_words(docs: DataFrame, min_length: int = 6) -> DataFrame:
    """(word, n) for the runs of Latin letters of at least ``min_length``; only A-Z are lower-cased."""
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches):
        held = Counter()
        for batch in batches:
            for text in pc.ascii_lower(batch.column(0)).to_pylist():
                held.update(runs.findall(text))
                if len(held) > HELD_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(held.keys()), pa.array(held.values(), pa.int64())], ["word", "n"])
                    held.clear()
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

    return (docs.where("text is not null").select("text").mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def letter_rows(words: list[str]):
    """Words of one length at a time: their places in the list and their letters as a matrix."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        for part in np.array_split(at, max(1, len(at) * length // CHUNK)):
            if len(part):
                yield part, np.frombuffer("".join(words[i] for i in part).encode("latin-1"), np.uint8).reshape(-1, length)


def powers(length: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(length - 1, STEP, np.uint64)])


def places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Each hash's block, and the four bits that it sets there."""
    mixed = hashes ^ (hashes >> np.uint64(31))
    mixed = mixed * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    bits = np.zeros_like(mixed)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
    return (mixed >> np.uint64(24)) % np.uint64(blocks), bits


def shard_blocks(sizes: dict[int, int], limit: int = FILTER_BYTES) -> dict[int, int]:
    """Blocks of each length's filter, in proportion to its words and within ``limit`` bytes in all."""
    bits = min(WORD_BITS, limit * 8 / max(1, sum(sizes.values())))
    return {length: int(n * bits / 64) + 1 for length, n in sizes.items()}


def build_filters(vocabulary: DataFrame, limit: int = FILTER_BYTES) -> dict[int, np.ndarray]:
    """A Bloom filter for each word length. Tasks set the bits, Spark merges them."""
    shard = F.least(F.length("word"), F.lit(LONGEST))
    blocks = shard_blocks({r.shard: r.n for r in vocabulary.groupBy(shard.alias("shard")).agg(F.count("*").alias("n")).collect()}, limit)

    def set_bits(batches):
        for batch in batches:
            for _, letters in letter_rows(batch.column(0).to_pylist()):
                own = min(letters.shape[1], LONGEST)
                block, bits = places((LETTER[letters] * powers(letters.shape[1])).sum(1, dtype=np.uint64), blocks[own])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(block), own, np.int32)), pa.array(block.astype(np.int64)),
                                                  pa.array(bits.view(np.int64))], ["shard", "block", "bits"])

    merged = (vocabulary.select("word").mapInArrow(set_bits, "shard int, block bigint, bits bigint")
              .groupBy("shard", "block").agg(F.bit_or("bits").alias("bits")).toArrow())
    shards, at, bits = (merged.column(i).to_numpy() for i in range(3))
    filters = {length: np.zeros(n, np.uint64) for length, n in blocks.items()}
    for length, own in filters.items():
        own[at[shards == length]] = bits[shards == length].view(np.uint64)
    return filters


def likely_edits(words: list[str], filters: dict[int, np.ndarray]) -> tuple[list[int], list[str]]:
    """Edits that may be words: (place of the word in the list, edited word).

    Of two near words of one length only the one with the smaller letter is
    edited, and of two lengths only the longer, so a pair is found once.
    """
    owner, edited = [], []

    def known(hashes, length):
        own = filters.get(min(length, LONGEST))
        if own is None:
            return np.zeros(hashes.shape, bool)
        block, bits = places(hashes, len(own))
        return own[block] & bits == bits

    for at, letters in letter_rows(words):
        length = letters.shape[1]
        power = powers(length)
        terms = LETTER[letters] * power
        before = np.cumsum(terms, 1, dtype=np.uint64)
        whole = before[:, -1:]
        if length > 1:
            hit = known(before - terms + (whole - before) * BACK, length - 1)
            hit[:, :-1] &= letters[:, 1:] != letters[:, :-1]  # deleting either of two equal letters is one edit
            for row, i in np.argwhere(hit).tolist():
                owner.append(at[row])
                edited.append(words[at[row]][:i] + words[at[row]][i + 1:])
        for letter in ALPHABET:
            hit = known(whole - terms + LETTER[letter] * power, length) & (letters < letter)
            for row, i in np.argwhere(hit).tolist():
                owner.append(at[row])
                edited.append(words[at[row]][:i] + chr(letter) + words[at[row]][i + 1:])
    return owner, edited


def near_pairs(vocabulary: DataFrame, limit: int = FILTER_BYTES) -> DataFrame:
    """Every pair of near words, in both directions: word, n, near, near_n."""
    spark = vocabulary.sparkSession
    filters = spark.sparkContext.broadcast(build_filters(vocabulary, limit))

    def edit(batches):
        for batch in batches:
            for begin in range(0, batch.num_rows, 2000):
                part = batch.slice(begin, 2000)
                owner, edited = likely_edits(part.column(0).to_pylist(), filters.value)
                own = part.take(pa.array(owner, pa.int64()))
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), pa.array(edited, pa.string())], ["a", "a_n", "b"])

    likely = vocabulary.select("word", "n").mapInArrow(edit, "a string, a_n bigint, b string")
    pairs = likely.join(vocabulary.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
    return pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )).alias("pair")).select("pair.*")


def follow(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each word's chain of forms. Every round doubles the steps taken."""
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = steps.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return steps


def group_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """word, form, root, n, n_near, form_n for every word of all ``docs`` texts.

    Words have at least ``min_length`` letters and ``min_count`` occurrences
    (n). A word's form is its most frequent near word (ties: the first in
    code-point order) if that occurs at least ``ratio`` times as often, else
    null; root is the end of the chain of forms, or the word itself.

    Only the column text is read. Null and empty texts hold no words, repeated
    rows count each time, and an empty table gives no rows.
    """
    vocabulary = count_words(docs, min_length).where(F.col("n") >= min_count).checkpoint()
    near = (near_pairs(vocabulary).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    words = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")).checkpoint()
    return words.join(follow(words.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
