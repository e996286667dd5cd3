"""Word bigram scores by deleted interpolation.

The probability of a word mixes three estimates: how often it followed the word
before it, how often it occurs at all, and the same smoothed so that unseen words
have a share. The weights depend on how often the context was seen; they are
learned by expectation-maximisation on held-out counts: for every training word
of the corpus, its own occurrence is taken off the counts.

Texts are dealt into blocks where they are read. Each block counts its distinct words and bigrams,
a shuffle adds the counts up over the corpus, and every block gets back the
totals of just what it holds, in the order of its keys. So no task and no
broadcast holds the whole model.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.words import word_codes

BLOCK_BYTES = 8_000_000
CONTEXTS = np.array([1, 2, 4, 8, 16, 64, 256, 1024, 8192, 65536])  # lower ends of the context-frequency buckets
ROUNDS = 30
STEPS = 4  # cells per doubling in the table of held-out estimates
END = np.uint64(0x9E3779B97F4A7C15)


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed; their high bytes, mostly zero, stand together."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def _word_keys(words: pa.Array) -> np.ndarray:
    """A 64-bit key for each distinct word."""
    return np.fromiter((xxhash.xxh64_intdigest(w) for w in words.to_pylist()), np.uint64, len(words))


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word and bigram keys of all texts, each followed by one end, and the bounds of the texts.

    A bigram's key is odd, a word's even. A text's first word follows an end.
    """
    codes, bounds, words = word_codes(texts)
    keys = np.append(_word_keys(words), END) & ~np.uint64(1)
    ended = np.insert(codes, bounds[1:], len(words))
    word = keys[ended]
    before = np.roll(word, 1)
    pair = (before * np.uint64(0xD6E8FEB86659FD93) ^ (word >> np.uint64(7)) * np.uint64(0xA0761D6478BD642F) ^ word) | np.uint64(1)
    return word, pair, bounds + np.arange(len(bounds))


def _local_counts(table: pa.Table):
    """The block's distinct keys, their training counts, and each word's and bigram's place among them."""
    word, pair, bounds = _ngrams(table.column("text").combine_chunks())
    learn = np.repeat(table.column("learn").to_numpy(), np.diff(bounds))
    keys, place = np.unique(np.concatenate([word, pair]), return_inverse=True)
    counts = np.bincount(place[np.concatenate([learn, learn])], minlength=len(keys))
    return keys, counts, place[:len(word)], place[len(word):], learn, bounds


def _deal(batches):
    """Batches with each row's block: the next BLOCK_BYTES of text of a partition, however it is batched."""
    partition, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        size = before + np.cumsum(pc.binary_length(batch.column("text")).to_numpy().astype(np.int64))
        before = int(size[-1]) if len(size) else before
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array((size // BLOCK_BYTES << 32) + partition, pa.int64())],
                                         [*batch.schema.names, "block"])


def _whole_blocks(batches):
    """One table per block."""
    held, current = [], None
    for batch in _deal(batches):
        block = batch.column("block").to_numpy()
        cuts = np.r_[0, np.flatnonzero(np.diff(block)) + 1, len(block)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b > a:
                if held and block[a] != current:
                    yield pa.Table.from_batches(held)
                    held = []
                current = block[a]
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _totals(rows: DataFrame, parts: int) -> DataFrame:
    """Packed corpus totals of each block's keys, one row per range of keys.

    Rows of block -1 carry the number of training tokens and distinct words.
    """
    edges = (np.arange(1, parts, dtype=object) * 2 ** 64 // parts).astype(np.uint64)

    def count(batches):
        for table in _whole_blocks(batches):
            yield from cells_of(table).to_batches()

    def cells_of(table: pa.Table) -> pa.Table:
        keys, counts, *_ = _local_counts(table)
        cuts = np.r_[0, np.searchsorted(keys, edges), len(keys)]
        cells = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        return pa.table({"part": pa.array([c[0] for c in cells], pa.int64()),
                         "block": pa.repeat(table.column("block")[0], len(cells)),
                         "keys": pa.array([_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in cells], pa.binary()),
                         "counts": pa.array([_pack(counts[a:b].astype(np.int64)) for _, a, b in cells], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        held = [np.cumsum(_unpack(x).view(np.uint64)) for x in table.column("keys").to_pylist()]
        keys, place = np.unique(np.concatenate(held), return_inverse=True)
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, place, np.concatenate([_unpack(x) for x in table.column("counts").to_pylist()]))
        words = total[keys % 2 == 0]
        ends = np.cumsum([len(x) for x in held])[:-1]
        totals = [_pack(np.array([words.sum(), (words > 0).sum()], np.int64)), *(_pack(total[x]) for x in np.split(place, ends))]
        return pa.table({"block": pa.array([-1, *table.column("block").to_pylist()], pa.int64()),
                         "part": pa.repeat(table.column("part")[0], len(totals)), "totals": pa.array(totals, pa.binary())})

    packed = rows.mapInArrow(count, "part bigint, block bigint, keys binary, counts binary")
    return packed.groupBy("part").applyInArrow(add, "block bigint, part bigint, totals binary")


def _estimates(texts: pa.Table, slices: pa.Table, tokens: int, deleted: bool):
    """For every word: its bigram and unigram estimates, context bucket, and count.

    With ``deleted`` each training word's own occurrence is taken off first.
    """
    _, _, word, pair, learn, bounds = _local_counts(texts)
    counts = np.concatenate([_unpack(x) for x in slices.sort_by("part").column("totals").to_pylist()])
    context = counts[np.roll(word, 1)]
    off = learn.astype(np.int64) if deleted else 0
    single, double, context = counts[word] - off, counts[pair] - off, context - off
    bigram = np.where(context > 0, double / np.maximum(context, 1), 0.0)
    return bigram, single / max(1, tokens), np.searchsorted(CONTEXTS, context, side="right"), counts[word], learn, bounds


def fit_weights(cells: list[tuple], distinct: int) -> np.ndarray:
    """Mixture weights per context bucket, by expectation-maximisation.

    ``cells`` are (bucket, bigram estimate, unigram estimate, occurrences). A
    context never seen has no bigram share.
    """
    weights = np.tile([0.4, 0.5, 0.1], (len(CONTEXTS) + 1, 1))
    weights[0] = 0, 0.9, 0.1
    if cells:
        bucket, bigram, unigram, times = (np.array(x) for x in zip(*cells))
        parts = np.stack([bigram, unigram, np.full(len(bigram), 1 / (distinct + 1))], axis=1)
        for _ in range(ROUNDS):
            share = weights[bucket] * parts
            share *= (times / share.sum(1))[:, None]
            grown = np.full_like(weights, 1e-3) * [1, 1, 1]
            np.add.at(grown, bucket, share)
            grown[0, 0] = 0
            weights = grown / grown.sum(1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, learn) -> DataFrame:
    """log10 probabilities of every whole text, learning from the rows where ``learn`` holds.

    Returns doc_id, n_tokens (words and one end), n_known, train_tokens,
    base_score (add-one unigrams) and score. A null text counts as empty: its
    end alone. Without training texts every word is unknown. ``docs`` is read
    several times and must give the same order each time, as stored tables do.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce(F.col("text"), F.lit(""))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    count = max(1, -(-size // BLOCK_BYTES))
    rows = docs.select("doc_id", text.alias("text"), learn.alias("learn"))
    blocks = rows.mapInArrow(_deal, f"doc_id {id_type}, text string, learn boolean, block bigint")
    slices = _totals(rows, count).checkpoint()
    sums = slices.where("block = -1").select("totals").toLocalIterator()
    tokens, distinct = (int(x) for x in sum((_unpack(r.totals) for r in sums), np.zeros(2, np.int64)))
    slices = slices.where("block >= 0")

    def held_out(texts: pa.Table, own: pa.Table) -> pa.Table:
        bigram, unigram, bucket, _, learn_, _ = _estimates(texts, own, tokens, True)
        log = [np.where(x > 0, np.round(np.log2(np.maximum(x, 1e-18)) * STEPS), -1000).astype(np.int64) for x in (bigram, unigram)]
        # One number per cell sorts faster than three; logarithms lie between -1000 and 0.
        cells, times = np.unique(((bucket << 10 | log[0] + 1000) << 10 | log[1] + 1000)[learn_], return_counts=True)
        return pa.table({"bucket": cells >> 20, "bigram": (cells >> 10 & 1023) - 1000, "unigram": (cells & 1023) - 1000,
                         "times": times.astype(np.int64)})

    table = (blocks.select("text", "learn", "block").groupBy("block").cogroup(slices.groupBy("block"))
             .applyInArrow(held_out, "bucket bigint, bigram bigint, unigram bigint, times bigint")
             .groupBy("bucket", "bigram", "unigram").agg(F.sum("times")).collect())
    value = lambda step: 2.0 ** (step / STEPS) if step > -1000 else 0.0
    weights = fit_weights([(b, value(x), value(y), n) for b, x, y, n in table], distinct)

    def score(texts: pa.Table, own: pa.Table) -> pa.Table:
        bigram, unigram, bucket, known, _, bounds = _estimates(texts, own, tokens, False)
        mixed = weights[bucket, 0] * bigram + weights[bucket, 1] * unigram + weights[bucket, 2] / (distinct + 1)
        base = np.log10((known + 1) / (tokens + distinct + 1))
        total = lambda x: np.add.reduceat(x, bounds[:-1])
        return pa.table([texts.column("doc_id"), pa.array(np.diff(bounds)), pa.array(total((known > 0).astype(np.int64))),
                         pa.array(np.full(len(texts), tokens)), pa.array(total(base)), pa.array(total(np.log10(mixed)))], names)

    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return blocks.groupBy("block").cogroup(slices.groupBy("block")).applyInArrow(
        score, f"doc_id {id_type}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")

