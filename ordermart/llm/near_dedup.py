"""SimHash near-duplicate detection with BK-trees.

Each text gets a 64-bit fingerprint; fingerprints that differ in few bits are
linked, and linked documents form groups. Equal fingerprints are merged first,
so thousands of copies cost one tree node.

Two fingerprints within three bits agree on at least two of five bit blocks.
Every pair of blocks therefore deals the fingerprints into shards, and each
shard gets a BK-tree: children hang on edges keyed by their Hamming distance to
the parent, and a search follows only edges within the radius. A tree travels
to its shard's tasks through a shuffle, since a broadcast of all trees would
grow with the corpus. A shard with very many fingerprints is cut into slots,
and every pair of slots gets a tree of its own, so no link is lost.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.words import map_texts, ranges, text_key

BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))  # first bit and width
MAX_BITS = 3
SLOT = 2048
FRONTIER = 4_000_000


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of the XXH64 (seed 42) values of a text's word shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, total, 65536):
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), 42)
                              for i in range(at, min(total, at + 65536))), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and signed 64-bit fingerprint of every whole text; without words it is 0."""
    return map_texts(docs, "fingerprint bigint",
                     lambda texts: [[fingerprint(t, shingle) for t in texts.cast(pa.binary()).to_pylist()]])


def merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of a[i] and b[i]; a group's label is its smallest member."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        if not (open_ := low != high).any():
            return label
        np.minimum.at(label, high[open_], low[open_])
        while (label[label] != label).any():
            label = label[label]


def tree_groups(shard: np.ndarray, prints: np.ndarray, radius: int = MAX_BITS) -> np.ndarray:
    """For each fingerprint the first one of its linked group within the shard.

    ``shard`` is sorted. All shards' trees are built and searched side by side.
    """
    prints = prints.view(np.uint64)
    size = len(prints)
    begins = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
    counts = np.diff(np.r_[begins, size])
    root = np.repeat(begins, counts)
    node, left = root.copy(), np.flatnonzero(np.arange(size) != root)
    slots, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while len(left):
        slot = node[left] * 65 + np.bitwise_count(prints[left] ^ prints[node[left]])
        edge, first, which = np.unique(slot, return_index=True, return_inverse=True)
        child = left[first]
        slots.append(edge)
        children.append(child)
        node[left] = child[which]
        left = left[node[left] != left]
    edges, children = np.concatenate(slots), np.concatenate(children)
    order = np.argsort(edges)
    edges, children = edges[order], children[order]
    label = np.arange(size)
    part = np.cumsum(np.repeat(counts, counts)) // FRONTIER
    for queries in np.split(np.arange(size), np.flatnonzero(np.diff(part)) + 1):
        at = root[queries]
        while len(queries):
            bits = np.bitwise_count(prints[queries] ^ prints[at]).astype(np.int64)
            near = bits <= radius
            label = merge(label, queries[near], at[near])
            low = np.searchsorted(edges, at * 65 + np.maximum(bits - radius, 0))
            high = np.searchsorted(edges, at * 65 + np.minimum(bits + radius, 64), side="right")
            edge, owner = ranges(low, high)
            queries, at = queries[owner], children[edge]
    return label


def _tree_links(batches):
    """Links of each shard; the rows of a shard are adjacent."""
    kept = None

    def links(table):
        shard, prints = table.column("shard").to_numpy(), table.column("fingerprint").to_numpy()
        first = tree_groups(shard, prints)
        linked = first != np.arange(len(first))
        return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[first[linked]])], ["a", "b"])

    for batch in batches:
        table = pa.Table.from_batches([batch] if kept is None else [*kept.to_batches(), batch]).combine_chunks()
        shard = table.column("shard").to_numpy()
        if len(shard):
            full = int(np.searchsorted(shard != shard[-1], False, side="left")) if shard[0] == shard[-1] else int(
                np.flatnonzero(shard != shard[-1])[-1] + 1)
            if full:
                yield links(table.slice(0, full))
            kept = table.slice(full)
    if kept is not None and kept.num_rows:
        yield links(kept)


def links(distinct: DataFrame) -> DataFrame:
    """Enough links (a, b) between distinct fingerprints to connect every group."""
    f = F.col("fingerprint")
    keys = []
    for k, pair in enumerate(combinations(BLOCKS, 2)):
        bits = [F.shiftrightunsigned(f, at).bitwiseAND(F.lit((1 << width) - 1)) for at, width in pair]
        keys.append(F.lit(k << 32) + F.shiftleft(bits[0], 13) + bits[1])
    rows = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    shared = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    slots = F.ceil(F.col("n") / SLOT).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), slots).cast("int")
    dealt = (rows.join(shared, "key")
             .select("fingerprint", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), slots - 1)).alias("other"))
             .select("fingerprint", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("shard")))
    return (dealt.repartition("shard").sortWithinPartitions("shard", "fingerprint")
            .mapInArrow(_tree_links, "a bigint, b bigint"))


def connected(edges: DataFrame) -> DataFrame:
    """Each linked node and the smallest node of its component: (node, root).

    Every round points each node's neighbours at the smallest of them, which
    at least halves the distance to the root; rounds are checkpointed, so a
    lost executor costs one round at most.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = (both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .where("a <> b").distinct())
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        edges = (larger.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _grouped(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, signed fingerprint, component_id, and ``root``, a fingerprint that names the group."""
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected(links(distinct))
    placed = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(placed.join(smallest, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id (the group's smallest doc_id).

    Null and blank texts have fingerprint zero and form one group. Repeated
    rows stay repeated. A group whose ids are all null has a null component.
    """
    return _grouped(docs, shingle).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One document of each group: the one with the smallest id, once.

    Rows with one id but different texts count as documents of their own. A
    null id comes last, so it stays only where its group has no other.
    """
    order = [F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), text_key("text").alias("text_key")]
    first = (_grouped(docs.select(F.struct(*order).alias("doc_id"), "text"), shingle)
             .where("doc_id = component_id").groupBy("root").agg(F.min("doc_id").alias("first")).select("first.*"))
    same = docs["doc_id"].eqNullSafe(first["doc_id"]) & (text_key(docs["text"]) == first["text_key"])
    kept = docs.join(first, same, "left_semi").withColumn("_text_key", text_key("text"))
    return kept.dropDuplicates(["doc_id", "_text_key"]).select(docs.columns)
