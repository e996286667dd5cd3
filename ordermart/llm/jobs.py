"""Text jobs: each takes a session and the folder holding the input tables."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import (chat, language_model, lexicon, licenses, near_dedup, packing, personal_data, quality, search,
                           tokens, toxicity)
from ordermart.session import read_table

TOXIC_FROM = 0.3


def _held_out(parts: int):
    """Documents kept away from training: a checksum of the id picks one part in ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def tokenizer(name: str) -> str:
    return tokens.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; the network learns from three quarters of the labels."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~_held_out(4))
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", _held_out(4).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document, with cutoffs learned from the labels."""
    judged = quality.judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of token sequences, similar documents side by side."""
    return packing.with_checksum(packing.pack(read_table(spark, folder, "documents"), tokenizer("word_bpe_49k.json")))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document under a bigram model of six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    scored = language_model.score_texts(docs, ~_held_out(7))
    return scored.select("doc_id", _held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level tokens of every document, and digests of the ids and the decoded text."""
    return lexicon.encode_and_decode(read_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in every document."""
    return licenses.scan_licences(read_table(spark, folder, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of the turns and of the text under the loss mask, read back from the formatted text."""
    def digest(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                own, loss = chat.read_turns(text), chat.read_loss(text, spans)
                said = "".join(f"{role}\n{body}\n" for role, body in own)
                rows.append((len(own), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                             hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            columns = [pa.array([r[i] for r in rows], pa.string() if i in (1, 3) else pa.int64()) for i in range(5)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = turns.schema["conv_id"].dataType.simpleString()
    return chat.format_conversations(turns).mapInArrow(
        digest, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best BM25 matches, itself included, of each document whose id is divisible by 50."""
    docs = read_table(spark, folder, "documents")
    queries = docs.where("doc_id % 50 = 0").select(F.col("doc_id").alias("query_id"), "text")
    return search.top_k(docs, queries)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: rule matches counted and digested, then all spans as text."""
    docs = read_table(spark, folder, "documents")
    found = personal_data.find(docs, personal_data.learn(personal_data.training_passages(docs)))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter(by_rule, lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    by_rule = F.filter("spans", lambda s: s.by_rule)
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(written(by_rule), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
