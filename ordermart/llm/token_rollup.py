"""Token totals by source, language and tokenizer version, kept by deltas.

A change is a signed row: an insert adds a document's tokens, a delete takes
them away, and a revised count does both. A batch's changes are summed and
stored under the batch's id; storing a batch again replaces it by itself, so a
repeated or restarted commit counts once. Totals are sums over the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.tokens import token_counts
from ordermart.llm.words import map_texts

KEYS = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, definition: str, version: str) -> DataFrame:
    """source, lang, tokenizer and n_tokens of every whole text; a null text has none."""
    sent = docs.sparkSession.sparkContext.broadcast(definition)
    tagged = docs.select(F.struct("doc_id", "source", "lang").alias("doc_id"), "text")
    counted = map_texts(tagged, "n_tokens bigint", lambda texts: [token_counts(texts, sent.value)])
    return counted.select("doc_id.*", F.lit(version).alias("tokenizer"), "n_tokens")


def inserted(counts: DataFrame) -> DataFrame:
    return counts.withColumn("sign", F.lit(1))


def deleted(counts: DataFrame) -> DataFrame:
    return counts.withColumn("sign", F.lit(-1))


def revised(old: DataFrame, new: DataFrame) -> DataFrame:
    return deleted(old).unionByName(inserted(new))


def commit(changes: DataFrame, store: str, batch: str) -> None:
    """Store a batch's summed changes; the same batch again replaces itself."""
    sums = changes.groupBy(*KEYS).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens"))
    sums.write.mode("overwrite").parquet(f"{store}/batch={batch}")


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version; empty groups go."""
    sums = spark.read.option("basePath", store).parquet(f"{store}/batch=*")
    return sums.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0")
