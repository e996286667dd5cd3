"""Exact BM25 top-k search with whole documents as queries.

Documents are dealt into shards of bounded size, each indexed once. A shard first
estimates the scores of many queries at once, in single precision: frequent words
by a matrix product, all others by their postings. Only documents that can still be
among a query's k best, given the error of the estimate, are then scored exactly.
Document frequencies and lengths are those of the whole corpus, so scores compare
across shards and their merged best are exact.

Queries are broadcast in rounds of bounded size. A round searches the shards in steps
of growing size; from the second step on, a shard returns only documents that reach
the query's k-th best score so far, and k at most, however many are equal.
"""

from __future__ import annotations

import pickle
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.words import map_texts, parts, ranges, text_key, word_codes

K1, B = 1.2, 0.75
SHARD_BYTES = 16_000_000
ROUND_TERMS = 2_000_000  # distinct words of the queries broadcast at once, 12 bytes each
FIRST_SHARDS, STEP_GROWTH = 4, 4  # shards searched in the first step; all after a step, as a multiple of those before it
FREQUENT = 1 / 16  # of a shard's documents: words in more of them go into the matrix
MATRIX_CELLS = 16_000_000
BATCH_CELLS = 1_000_000  # scores and postings of the queries estimated at once


def word_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words' 64-bit keys, sorted, each word's place among them, and the bounds of the texts."""
    codes, bounds, words = word_codes(texts)
    keys, place = np.unique(np.fromiter((xxhash.xxh64_intdigest(w) for w in words.to_pylist()), np.uint64, len(words)).view(np.int64),
                            return_inverse=True)
    return keys, place[codes], bounds


class Shard:
    """The words of a bounded number of documents and how often each document holds them."""

    def __init__(self, texts: pa.Array, mean: float):
        self.terms, code, bounds = word_terms(texts)
        lengths = np.diff(bounds)
        posting, times = np.unique(np.repeat(np.arange(len(texts)), lengths) * len(self.terms) + code, return_counts=True)
        doc, term = np.divmod(posting, max(1, len(self.terms)))
        self.term, self.times = term.astype(np.int32), times.astype(np.min_scalar_type(times.max(initial=0)))
        self.starts = np.searchsorted(doc, np.arange(len(texts) + 1))
        self.norm = K1 * (1 - B + B * lengths / mean)

    @cached_property
    def weights(self) -> np.ndarray:
        """What each posting adds to its document's score, without rarity. Made on first use, so not stored."""
        times = self.times.astype(np.float64)
        return times * (K1 + 1) / (times + np.repeat(self.norm, np.diff(self.starts)))

    def top(self, query: np.ndarray, rarity: np.ndarray, k: int, docs: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The k best of ``docs`` (ascending; all by default) and their exact scores, ties by place in the shard."""
        docs = np.arange(len(self.norm)) if docs is None else docs
        place = np.searchsorted(self.terms, query)
        known = place < len(self.terms)
        known[known] = self.terms[place[known]] == query[known]
        rare = np.zeros(len(self.terms))
        rare[place[known]] = rarity[known]
        held, of = ranges(self.starts[docs], self.starts[docs + 1])
        scores = np.bincount(of, self.weights[held] * rare[self.term[held]], minlength=len(docs))
        best = np.lexsort((docs, -scores))[:k]
        best = best[scores[best] > 0]
        return docs[best], scores[best]

    def candidates(self, words: np.ndarray, rarity: np.ndarray, codes: np.ndarray, bounds: np.ndarray, least: np.ndarray, k: int):
        """Each query's number and the documents that can be among its k best and score ``least`` or more.

        ``words`` are sorted keys; ``codes`` holds the places of the queries' words among them, ``bounds`` where each query begins.
        """
        size, queries = len(self.norm), len(bounds) - 1
        docs = np.repeat(np.arange(size), np.diff(self.starts))
        order = np.argsort(self.term, kind="stable")
        weights, docs = self.weights[order].astype(np.float32), docs[order]
        held = np.bincount(self.term, minlength=len(self.terms))
        starts = np.cumsum(held) - held
        frequent = np.argsort(-held)[:MATRIX_CELLS // size]
        frequent = frequent[held[frequent] > FREQUENT * size]
        row = np.full(len(self.terms), -1)
        row[frequent] = np.arange(len(frequent))
        matrix = np.zeros((len(frequent), size), np.float32)
        cells, of = ranges(starts[frequent], starts[frequent] + held[frequent])
        matrix[of, docs[cells]] = weights[cells]
        slack = (len(frequent) + 32) * 2.0 ** -23  # no sum of so many positive numbers is further off, in proportion

        _, own, asked = np.intersect1d(self.terms, words, assume_unique=True, return_indices=True)
        place = np.full(len(words), -1)
        place[asked] = own
        place, owner, rare = place[codes], np.repeat(np.arange(queries), np.diff(bounds)), rarity[codes]
        known = place >= 0
        place, owner, rare = place[known], owner[known], rare[known]
        in_matrix = row[place] >= 0
        work = np.cumsum(size + np.bincount(owner, np.where(in_matrix, 0, held[place]), minlength=queries))
        cuts = (np.flatnonzero(np.diff(work // BATCH_CELLS)) + 1).tolist()
        first = np.searchsorted(owner, np.arange(queries + 1))
        for a, b in zip([0, *cuts], [*cuts, queries]):
            part = np.arange(first[a], first[b])
            some, rest = part[in_matrix[part]], part[~in_matrix[part]]
            asked = np.zeros((b - a, len(frequent)), np.float32)
            asked[owner[some] - a, row[place[some]]] = rare[some]
            cells, of = ranges(starts[place[rest]], starts[place[rest]] + held[place[rest]])
            scores = asked @ matrix
            scores += np.bincount(((owner[rest] - a) * size)[of] + docs[cells], weights[cells] * rare[rest][of],
                                  minlength=scores.size).reshape(scores.shape)
            floor = least[a:b] * (1 - slack)
            new = np.flatnonzero(floor == 0)
            if len(new) and size > k:
                floor[new] = np.partition(scores[new], size - k, axis=1)[:, size - k] * (1 - 2 * slack)
            query, found = np.nonzero(scores >= np.maximum(floor, np.finfo(np.float32).tiny).astype(np.float32)[:, None])
            ends = np.flatnonzero(np.diff(query, append=-1)) + 1
            for begin, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
                yield a + query[begin], found[begin:end]


def corpus_counts(docs: DataFrame) -> DataFrame:
    """term and the number of documents that hold it; for term null, the number of words."""
    def run(batches):
        for batch in (part for whole in batches for part in parts(whole, 0)):
            term, code, bounds = word_terms(batch.column(0))
            doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            held = np.bincount(np.unique(code * len(bounds) + doc) // len(bounds), minlength=len(term))
            total = np.arange(len(term) + 1) == len(term)
            yield pa.RecordBatch.from_arrays([pa.array(np.r_[term, 0], mask=total), pa.array(np.r_[held, len(code)])], ["term", "n"])

    rows = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "term bigint, n bigint")
    return rows.groupBy("term").agg(F.sum("n").alias("n"))


def top_k(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank (from 1), doc_id and score of each query's best k documents.

    ``queries`` has query_id and text. Documents without a common word are never
    returned; equal scores rank by doc_id, repeated rows each take a rank, and
    repeated queries are asked once. A null text has no words.
    """
    id_type, query_type = (d.schema[c].dataType.simpleString() for d, c in ((docs, "doc_id"), (queries, "query_id")))
    text = F.coalesce(F.col("text"), F.lit(""))
    total, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()
    shards = max(1, -(-size // SHARD_BYTES))
    counts = corpus_counts(docs).checkpoint()
    mean = max(1.0, (counts.where("term is null").agg(F.sum("n")).first()[0] or 0) / max(1, total))

    def distinct_terms(texts):
        keys, code, bounds = word_terms(texts)
        return [pa.array([keys[np.unique(code[a:b])] for a, b in zip(bounds[:-1], bounds[1:])], pa.list_(pa.int64()))]

    rarity = F.log1p((total - F.col("n") + 0.5) / (F.col("n") + 0.5))
    query = F.struct(F.col("query_id").alias("id"), text_key("text").alias("text_key"))  # one id may ask with several texts
    asked = (map_texts(queries.select(query.alias("doc_id"), "text"), "terms array<bigint>", distinct_terms)
             .dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("query"), F.explode("terms").alias("term"))
             .join(counts, "term").groupBy("query")
             .agg(F.sort_array(F.collect_list(F.struct("term", rarity.alias("rarity")))).alias("terms")).checkpoint())
    rounds = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // ROUND_TERMS)
    # Within a shard documents lie in the order of their ids, so that ties are cut by id.
    dealt = (docs.select(F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)).alias("shard"), "doc_id", text.alias("text"))
             .repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("doc_id"))

    def build(batches):
        held = list(batches)
        if held:
            table = pa.Table.from_batches(held).combine_chunks()
            del held
            ids, index = table.column(1).combine_chunks(), Shard(table.column(2).combine_chunks(), mean)
            yield pa.RecordBatch.from_arrays([table.column(0)[:1].combine_chunks(), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                                              pa.array([pickle.dumps(index)])], ["shard", "ids", "index"])

    def answer(sent, reached):
        def run(batches):
            asks, *words, codes, bounds = sent.value
            least = reached.value
            for ids, stored in ((batch.column(0)[i].values, batch.column(1)[i]) for batch in batches for i in range(batch.num_rows)):
                index, found = pickle.loads(stored.as_py()), []
                for query, near in index.candidates(*words, codes, bounds, least, k):
                    own = codes[bounds[query]:bounds[query + 1]]
                    best, scores = index.top(*(x[own] for x in words), k, near)
                    enough = scores >= least[query]
                    found.append((np.full(enough.sum(), query), best[enough], scores[enough]))
                for begin in range(0, len(found), 1000):
                    query, best, scores = map(np.concatenate, zip(*found[begin:begin + 1000]))
                    yield pa.RecordBatch.from_arrays([pa.array(query), asks.take(pa.array(query)), ids.take(pa.array(best)), pa.array(scores)],
                                                     ["number", "query", "doc_id", "score"])

        return run

    columns = f"number bigint, query struct<id:{query_type},text_key:bigint>, doc_id {id_type}, score double"
    none = docs.sparkSession.createDataFrame([], columns)
    best = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    found = none.withColumn("rank", F.lit(0))
    index = dealt.mapInArrow(build, f"shard bigint, ids array<{id_type}>, index binary").checkpoint() if rounds else None
    context = docs.sparkSession.sparkContext
    for part in range(rounds):
        own = asked.where(F.pmod(F.xxhash64("query"), F.lit(rounds)) == part).toArrow().combine_chunks()
        if not own.num_rows:
            continue
        asks, terms = (own.column(c).combine_chunks() for c in ("query", "terms"))
        keys, rare = (terms.values.field(i).to_numpy() for i in (0, 1))
        words, place, codes = np.unique(keys, return_index=True, return_inverse=True)
        sent = context.broadcast((asks, words, rare[place], codes.astype(np.int32), terms.offsets.to_numpy()))
        least, top, begin = np.zeros(len(asks)), none, 0
        while begin < shards:
            end = max(FIRST_SHARDS, begin * STEP_GROWTH)
            reached = context.broadcast(least)
            more = index.where((F.col("shard") >= begin) & (F.col("shard") < end)).select("ids", "index").mapInArrow(answer(sent, reached), columns)
            top = top.select(none.columns).union(more).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).checkpoint()
            reached.destroy()
            full = top.where(F.col("rank") == k).select("number", "score").toArrow()
            least[full.column(0).to_numpy()] = full.column(1).to_numpy()
            begin = end
        sent.destroy()
        found = found.union(top)
    return found.select(F.col("query.id").alias("query_id"), "rank", "doc_id", "score")
