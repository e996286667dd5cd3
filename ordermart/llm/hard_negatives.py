"""Hard negatives for contrastive training, mined by a secondary-sort shuffle.

An anchor's positives are its nearest rows of the same label. Its hard negatives
are rows of other labels that score a little below a positive: near enough to
teach something, not so near that they are likely mislabelled.

Every row is scored against the anchors, a bounded number of them at a time.
Tasks keep only what can still be in the result, first the positives, then the
best negatives of each positive's window. What is left travels under keys of
(anchor, descending score, id), sorted within partitions. One pass over an
anchor's sorted rows then opens a window at each positive and deals the
negatives to the open windows, so that no anchor is ever held whole.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.words import ranges

ROUND_BYTES = 32_000_000  # anchors' vectors broadcast at once, as doubles
ROUND_ANCHORS = 20_000
BLOCK = 256  # anchors scored in one matrix product
LOWEST = -2 ** 63


def whole_vectors(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """Rows of ``width`` components, each floor(scale * x); short vectors are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    at, row = ranges(np.zeros(len(lengths), np.int64), lengths)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(lengths), width))
    out[row[at < width], at[at < width]] = np.floor(scale * values[at < width])
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond a long are held at its ends."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, LOWEST + 1, 2 ** 63 - 1).astype(np.int64)


def first_rows(score: np.ndarray, row_id: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The first k different (score, id) pairs: high scores first, ties by smaller id."""
    order = np.lexsort((row_id, -score))
    score, row_id = score[order], row_id[order]
    new = np.r_[True, (score[1:] != score[:-1]) | (row_id[1:] != row_id[:-1])][:len(score)]
    return score[new][:k], row_id[new][:k]


def _best_in_windows(rows: DataFrame, anchors, same_label: bool, k: int, scale: int) -> DataFrame:
    """(anchor_id, score, row_id): for each anchor and score window a task's first k rows.

    ``anchors`` is a broadcast (ids, labels, vectors, windows); a window is a
    lowest and a highest score.
    """
    def run(batches):
        ids, labels, vectors, windows = anchors.value
        kept = {}
        for batch in batches:
            row_id, label = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            repeats = len(row_id) - len(np.unique(row_id))
            rest = whole_vectors(batch.column(2), vectors.shape[1], scale)
            fits = {x: np.flatnonzero((label == x) == same_label) for x in np.unique(labels)}
            for begin in range(0, len(ids), BLOCK):
                scores = inner_products(vectors[begin:begin + BLOCK], rest)
                for a, own in enumerate(scores, begin):
                    own, others = own[fits[labels[a]]], row_id[fits[labels[a]]]
                    for w, (low, high) in enumerate(windows[a]):
                        held = kept.get((a, w))
                        if held is not None and len(held[0]) == k:
                            low = max(low, held[0][-1])
                        inside = np.flatnonzero((own >= low) & (own <= high) & (others != ids[a]))
                        if not len(inside):
                            continue
                        if len(inside) > k + repeats:
                            least = np.partition(own[inside], -k - repeats)[-k - repeats]
                            inside = inside[own[inside] >= least]
                        found = own[inside], others[inside]
                        if held is not None:
                            found = np.r_[held[0], found[0]], np.r_[held[1], found[1]]
                        kept[a, w] = first_rows(*found, k)
        at = sorted(kept)
        for begin in range(0, len(at), 10_000):
            part = at[begin:begin + 10_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([ids[a] for a, _ in part], [len(kept[x][0]) for x in part]), pa.int64()),
                 pa.array(np.concatenate([kept[x][0] for x in part])), pa.array(np.concatenate([kept[x][1] for x in part]))],
                ["anchor_id", "score", "row_id"])

    return rows.mapInArrow(run, "anchor_id bigint, score bigint, row_id bigint").distinct()


def deal_to_windows(keys, negatives: int, low: int, high: int):
    """Hard negatives from one partition's sorted (anchor, -score, is_negative, id) keys."""
    anchor = before = None
    for key in keys:
        if key == before:
            continue
        before = key
        if key[0] != anchor:
            anchor, windows = key[0], []
        score = -key[1]
        if not key[2]:
            windows.append([key[3], score, 0])
            continue
        for window in windows:
            positive, top, given = window
            if given < negatives and low * top <= 100 * score <= high * top:
                window[2] += 1
                yield anchor, positive, window[2], key[3], top, score


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
         low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``rows`` holds vec_id, label and embedding; other columns are ignored. A
    score is the inner product of two rows' floor(scale * component). For each
    of an anchor's first ``positives`` rows of its own label come the first
    ``negatives`` rows of other labels that score ``low`` to ``high`` per cent
    of the positive, ties by smaller id.

    Rows with a null id, label or vector, or with a null or non-finite
    component take no part. Equal rows count once; rows that share an id but
    differ count by themselves, except that only one of them (the smallest by
    label, then vector) is an anchor. No rows give no rows.
    """
    spark = rows.sparkSession
    x = F.col("embedding")
    good = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = (rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), x)
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & good))
    anchors = (rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
               .select("vec_id", "row.*").checkpoint())
    count, width = anchors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    rounds = max(math.ceil(count / ROUND_ANCHORS), math.ceil(count * (width or 0) * 8 / ROUND_BYTES))
    found = spark.createDataFrame([], "anchor_id bigint, score bigint, negative boolean, row_id bigint")
    for part in range(rounds):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == part).toArrow().combine_chunks()
        if not own.num_rows:
            continue
        vectors = whole_vectors(own.column("embedding").combine_chunks(), width, scale)
        ids, labels = own.column("vec_id").to_numpy(), own.column("label").to_numpy()
        sent = spark.sparkContext.broadcast((ids, labels, vectors, [[(LOWEST, 2 ** 63 - 1)]] * len(ids)))
        nearest = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "row_id")
        near = (_best_in_windows(rows, sent, True, positives, scale)
                .withColumn("at", F.row_number().over(nearest)).where(F.col("at") <= positives).drop("at").checkpoint())
        windows = {i: [] for i in ids.tolist()}
        for r in near.select("anchor_id", "score").distinct().collect():  # a few numbers for each anchor of the round
            windows[r.anchor_id].append((-(-low * r.score // 100), high * r.score // 100))
        again = spark.sparkContext.broadcast((ids, labels, vectors, [windows[i] for i in ids.tolist()]))
        far = _best_in_windows(rows, again, False, negatives, scale).checkpoint()
        for rest, negative in ((near, False), (far, True)):
            found = found.union(rest.select("anchor_id", "score", F.lit(negative), "row_id"))
        sent.destroy()
        again.destroy()
    keys = found.rdd.map(lambda r: ((r[0], -r[1], r[2], r[3]), None))
    dealt = keys.repartitionAndSortWithinPartitions(
        spark.sparkContext.defaultParallelism, lambda key: key[0]).mapPartitions(
        lambda pairs: deal_to_windows((key for key, _ in pairs), negatives, low, high))
    return spark.createDataFrame(dealt, "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                 "positive_score bigint, negative_score bigint", verifySchema=False)
