"""Lexical retrieval packing of documents into fixed-length token sequences.

Each text is read once, for its token ids; a term is a run of ids between white
space, so no later step needs the text. Documents are sorted by the rarest terms that they share with others, and cut
into shards of bounded size, so that similar documents meet wherever they were
stored. How rare a term is, and where the sorted documents are cut into
partitions, is counted over all documents. Each shard has an inverted index with BM25 weights; a seed document's
window is filled greedily with its most similar unused neighbours. The document that a window's end cuts
goes on as the next seed, so every window but a shard's last is full. The rest
of a shard is cut at powers of two, the lengths that need no padding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tokens import chunk_codes, encoder
from ordermart.llm.words import parts, ranges

WINDOW = 4096
SHARD_BYTES = 2_000_000  # of token ids and terms, which take about twice the ids
TASK_BYTES = 8 * SHARD_BYTES
HELD_COUNTS = 1_000_000  # terms that a task counts before it passes them on
RANK_BITS = 15  # the most frequent terms, so many that a rank fits, order the documents
RANKS = 4  # of a document's rarest terms
CUT_SHIFT = RANKS * RANK_BITS - 52  # partitions are cut by the bits of a place that a double holds
END = 2
K1, B = 1.2, 0.75


class Index:
    """Inverted index of one shard, with a BM25 weight in each posting."""

    def __init__(self, codes: np.ndarray, bounds: np.ndarray, terms: int):
        lengths = np.diff(bounds)
        size = len(lengths)
        doc = np.repeat(np.arange(size), lengths)
        key, times = np.unique(codes * size + doc, return_counts=True)
        self.docs, term, self.size = key % size, key // size, size
        held = np.bincount(term, minlength=terms)
        self.starts = np.concatenate([[0], np.cumsum(held)])
        rarity = np.log(1 + (size - held + 0.5) / (held + 0.5))
        norm = K1 * (1 - B + B * lengths / max(1.0, lengths.mean()))
        self.weights = rarity[term] * times * (K1 + 1) / (times + norm[self.docs])
        order = np.argsort(self.docs, kind="stable")
        self.terms = term[order]
        self.own = np.searchsorted(self.docs[order], np.arange(size + 1))

    def scores(self, seed: int) -> np.ndarray:
        """BM25 score of every document for the seed's distinct words."""
        query = self.terms[self.own[seed]:self.own[seed + 1]]
        at, _ = ranges(self.starts[query], self.starts[query + 1])
        return np.bincount(self.docs[at], self.weights[at], minlength=self.size)


def reading_order(index: Index, tokens: np.ndarray) -> list[int]:
    """All documents, each window's seed followed by its best unused neighbours."""
    unused, order, room, seed = np.ones(index.size, bool), [], 0, 0
    while unused.any():
        if not order:
            seed = int(np.argmax(unused))
            unused[seed] = False
            order.append(seed)
            room = WINDOW - tokens[seed] % WINDOW
            continue
        scores = np.where(unused, index.scores(seed), -1.0)
        for found in np.argsort(-scores, kind="stable")[:int(unused.sum())]:
            unused[found] = False
            order.append(int(found))
            room -= tokens[found]
            if room <= 0:  # this one is cut and seeds the next window
                seed, room = int(found), WINDOW - (-room) % WINDOW
                break
    return order


def _pieces(order: list[int], tokens: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece."""
    total = int(tokens.sum())
    lengths = [WINDOW] * (total // WINDOW) + [1 << b for b in range(WINDOW.bit_length() - 2, -1, -1) if total % WINDOW >> b & 1]
    pieces, sequence, offset = [], 0, 0
    for doc in order:
        start = 0
        while start < tokens[doc]:
            length = int(min(tokens[doc] - start, lengths[sequence] - offset))
            pieces.append((doc, start, length, sequence, offset))
            start, offset = start + length, offset + length
            if offset == lengths[sequence]:
                sequence, offset = sequence + 1, 0
    return pieces


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted; sorting is several times faster than np.unique."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]][:len(values)]]


def content_order(rank: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number per text, the lowest ranks of its terms; a term without a rank has the highest number."""
    none, lengths = (1 << RANK_BITS) - 1, np.diff(bounds)
    left = np.append(rank, none).astype(np.int16)
    number = np.zeros(len(lengths), np.int64)
    for _ in range(RANKS):
        lowest = np.where(lengths > 0, np.minimum.reduceat(left, bounds[:-1]), none).astype(np.int16) if len(lengths) else left[:0]
        number = number << RANK_BITS | lowest
        left[:-1][left[:-1] == np.repeat(lowest, lengths)] = none
    return number


def _ranks(terms: np.ndarray, ranked: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Each term's rank, where ``ranked`` are the terms with a rank, sorted, and ``order`` their ranks."""
    none = (1 << RANK_BITS) - 1
    place = np.searchsorted(ranked, terms)
    return np.where(np.append(ranked, 0)[place] == terms, np.append(order, none)[place], none).astype(np.int16)


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose rows are the values between the bounds."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _values(column: pa.ChunkedArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column, and where each row's begin."""
    lengths = pc.binary_length(column).to_numpy() // np.dtype(kind).itemsize
    return np.frombuffer(b"".join(column.to_pylist()), kind), np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def term_numbers(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 32-bit number for each term, from its token ids and their order.

    Terms begin at ``starts``; the ids at ``ends`` belong to none.
    """
    if not len(starts):
        return np.empty(0, np.uint32)
    lengths = np.diff(np.append(starts, len(ids)))
    place = np.arange(starts[0], len(ids), dtype=np.uint32) - np.repeat(starts.astype(np.uint32), lengths)
    mixed = ids[starts[0]:].astype(np.uint32) * np.uint32(0x9E3779B1) + (place + np.uint32(1)) * np.uint32(0xC2B2AE3D)
    mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x85EBCA77)
    mixed = (mixed ^ mixed >> np.uint32(13)) * np.uint32(0x27D4EB2F)
    mixed ^= mixed >> np.uint32(16)
    mixed[ends[ends >= starts[0]] - starts[0]] = 0
    return np.add.reduceat(mixed, starts - starts[0], dtype=np.uint32)


def _bits(sums: np.ndarray) -> np.ndarray:
    """Where each row's bits begin, one bit for each of its ids, in whole bytes."""
    return np.concatenate([[0], np.cumsum(-(-np.diff(sums) // 8) * 8)])


def _read(ids: pa.ChunkedArray, starts: pa.ChunkedArray, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All ids, where each row's begin, all terms, and where each row's begin."""
    ids, sums = _values(ids, kind)
    first = _bits(sums)
    at = np.flatnonzero(np.unpackbits(np.frombuffer(b"".join(starts.to_pylist()), np.uint8)))
    bounds = np.searchsorted(at, first)
    return ids, sums, term_numbers(ids, at + np.repeat((sums - first)[:-1], np.diff(bounds)), sums[1:] - 1), bounds


def _add_up(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Terms and their numbers of documents, each term once."""
    terms, place = np.unique(np.concatenate([np.empty(0, np.uint32), *(t for t, _ in counts)]), return_inverse=True)
    return terms, np.bincount(place, np.concatenate([np.empty(0), *(n for _, n in counts)]), len(terms)).astype(np.int64)


def tokenized(docs: DataFrame, definition: str, kind: str) -> DataFrame:
    """doc_id, spread, ids and starts (a bit for each id that begins a term) of all rows.

    Further rows, without ids, hold ``terms`` and in how many documents of a task each occurs (``held``).
    """
    def run(batches):
        def passed_on(counts):
            return pa.RecordBatch.from_arrays(
                [pa.nulls(1, id_type), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary()),
                 *(pa.array([x.tobytes()], pa.binary()) for x in counts)], names)

        counts, id_type = [], pa.null()
        for batch in (part for whole in batches for part in parts(whole, 1)):
            id_type, size = batch.column(0).type, batch.num_rows
            codes, bounds, chunks = chunk_codes(batch.column(1))
            ids, at = encoder(definition).encode(chunks)
            full = at[1:] > at[:-1]  # white space alone has no ids
            terms, term = np.unique(term_numbers(ids, at[:-1][full], np.empty(0, np.int64)), return_inverse=True)
            lengths = (at[1:] - at[:-1])[codes]
            sums = np.concatenate([[0], np.cumsum(lengths)])
            ends = sums[bounds] + np.arange(size + 1)
            every, _ = ranges(at[codes], at[codes + 1])
            tokens = np.insert(ids.astype(kind)[every], ends[1:] - np.arange(1, size + 1), END)
            doc, held, first = np.repeat(np.arange(size), np.diff(bounds)), full[codes], _bits(ends)
            starts = np.zeros(first[-1], bool)
            starts[(sums[:-1] - sums[bounds[:-1]][doc] + first[doc])[held]] = True
            found = _distinct(term[np.cumsum(full)[codes[held]] - 1] * size + doc[held]) // size
            counts.append((terms, np.bincount(found, minlength=len(terms))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), _binary(tokens, ends), _binary(np.packbits(starts), first // 8),
                 pa.nulls(size, pa.binary()), pa.nulls(size, pa.binary())], names)
            if sum(len(t) for t, _ in counts) > HELD_COUNTS:
                counts = [_add_up(counts)]
                if len(counts[0][0]) > HELD_COUNTS // 2:
                    yield passed_on(counts.pop())
        if counts:
            yield passed_on(_add_up(counts))

    names = ["doc_id", "spread", "ids", "starts", "terms", "held"]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64(F.monotonically_increasing_id()).alias("spread"))
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spread bigint, ids binary, starts binary, "
                                "terms binary, held binary")


def shared_terms(counted: DataFrame) -> np.ndarray:
    """The terms that most documents share, rarest first, from the counts of all tasks."""
    def read(batches):
        for batch in batches:
            for terms, held in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(terms, np.uint32).astype(np.int64)), pa.array(np.frombuffer(held, np.int64))],
                                                 ["term", "n"])

    counts = counted.select("terms", "held").mapInArrow(read, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    # Every partition sends its most frequent terms to the driver, so there are few.
    frequent = counts.where("n > 1").coalesce(8).orderBy(F.desc("n"), "term").limit((1 << RANK_BITS) - 1).collect()
    return np.array([r.term for r in reversed(frequent)], np.int64)


def _shards(batches):
    """Tables of neighbouring rows, of SHARD_BYTES at most unless one text is longer.

    Where a shard is half full, it ends with the group of its rarest term.
    """
    held, size, last = [], 0, None
    for batch in batches:
        start = 0
        lengths = 2 * pc.binary_length(batch.column("ids")).to_numpy()
        groups = (batch.column("place").to_numpy() >> RANK_BITS * (RANKS - 1)).tolist()
        for i, (group, length) in enumerate(zip(groups, lengths.tolist())):
            if size and (size + length > SHARD_BYTES or group != last and size > SHARD_BYTES // 2):
                yield pa.Table.from_batches([*held, batch.slice(start, i - start)])
                held, size, start = [], 0, i
            size, last = size + length, group
        held.append(batch.slice(start))
    if sum(x.num_rows for x in held):
        yield pa.Table.from_batches(held)


def by_content(docs: DataFrame, definition: str, kind: str) -> DataFrame:
    """doc_id, ids, starts and place of all rows, sorted by place within partitions of some TASK_BYTES.

    ``ids`` end with the end token and are of the numpy type ``kind``. A place
    that several partitions share is spread over them.
    """
    read = tokenized(docs, definition, kind).checkpoint()
    texts = read.where("ids is not null").select("doc_id", "spread", "ids", "starts")
    ranked = shared_terms(read.where("ids is null"))
    tasks = max(1, -(-2 * (texts.agg(F.sum(F.octet_length("ids"))).first()[0] or 0) // TASK_BYTES))

    def places(ids: pa.Array, starts: pa.Array) -> np.ndarray:
        _, _, terms, bounds = _read(ids, starts, kind)
        coded = pa.array(terms).dictionary_encode()
        return content_order(_ranks(coded.dictionary.to_numpy(), *sent.value)[coded.indices.to_numpy()], bounds)

    def measure(batches):
        for batch in (part for whole in batches for part in parts(whole, 0)):
            yield pa.RecordBatch.from_arrays([pa.array(places(*batch.columns) >> CUT_SHIFT)], ["place"])

    def deal(batches):
        for batch in (part for whole in batches for part in parts(whole, 2)):
            place = places(batch.column(2), batch.column(3))
            first, last = (np.searchsorted(cuts, place >> CUT_SHIFT, side) for side in ("left", "right"))
            part = first + batch.column(1).to_numpy() % (last - first + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place), pa.array(part.astype(np.int32))], names)

    names = [*texts.columns, "place", "part"]
    order = np.argsort(ranked)
    sent, cuts = docs.sparkSession.sparkContext.broadcast((ranked[order].astype(np.uint32), order)), np.empty(0, np.int64)
    if tasks > 1:
        shares = [i / tasks for i in range(1, tasks)]
        cuts = np.array(texts.select("ids", "starts").mapInArrow(measure, "place bigint")
                        .agg(F.percentile_approx("place", shares, max(10_000, 20 * tasks))).first()[0], np.int64)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    placed = texts.mapInArrow(deal, f"doc_id {id_type}, spread bigint, ids binary, starts binary, place bigint, part int")
    return placed.repartitionById(tasks, "part").sortWithinPartitions("place", "spread").select("doc_id", "ids", "starts", "place")


def pack(docs: DataFrame, definition: str) -> DataFrame:
    """One row per piece of a document, with its token ids (little-endian, 32 bits).

    ``definition`` is the text of a tokenizers JSON file. Every text, an empty
    or null one too, ends with one end token. Rows with equal ids are packed as
    documents of their own; an empty table gives no rows. ``sequence_id``
    numbers the sequences, with gaps.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    kind = "<u2" if max(encoder(definition).tokenizer.get_vocab().values(), default=0) < 1 << 16 else "<u4"

    def one(table: pa.Table, base: int) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        ids, sums, terms, bounds = _read(table.column("ids"), table.column("starts"), kind)
        coded = pa.array(terms).dictionary_encode()
        tokens = np.diff(sums)
        pieces = _pieces(reading_order(Index(coded.indices.to_numpy().astype(np.int64), bounds, len(coded.dictionary)), tokens), tokens)
        held = [ids[sums[doc] + start:sums[doc] + start + length].astype("<u4").tobytes() for doc, start, length, _, _ in pieces]
        doc, start, length, sequence, offset = (np.array(x) for x in zip(*pieces))
        return pa.table({"doc_id": table.column("doc_id").take(pa.array(doc)), "start": start, "length": length, "ids": pa.array(held, pa.binary()),
                         "doc_tokens": tokens[doc], "sequence_id": base + sequence, "offset": offset})

    def run(batches):
        base = TaskContext.get().partitionId() << 40
        for table in _shards(batches):
            packed = one(table, base)
            base = packed.column("sequence_id")[-1].as_py() + 1
            yield from packed.combine_chunks().to_batches()

    return by_content(docs, definition, kind).mapInArrow(
        run, f"doc_id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
