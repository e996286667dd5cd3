"""From raw documents to packed training sequences.

Stages run in order, each on what the one before it kept: quality rules,
toxicity, near-duplicates, packing. Every stage's result is written as Parquet
under the shared folder and read again, so a lost executor repeats one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import jobs, near_dedup, packing, quality, toxicity
from ordermart.llm.words import text_key
from ordermart.session import new_run_folder, read_table


def _keep(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents that ``kept`` names by id and text; ids may be null or repeated."""
    same = docs["doc_id"].eqNullSafe(kept["doc_id"]) & (text_key(docs["text"]) == kept["text_key"])
    return docs.join(kept, same, "left_semi")


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _keep(docs, quality.judge(docs, read_table(spark, folder, "labels")).where("kept").select("doc_id", "text_key"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score as clean."""
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    keyed = docs.select(F.struct("doc_id", text_key("text").alias("text_key")).alias("doc_id"), "text")
    return _keep(docs, toxicity.score(keyed, model).where(F.col("score") < jobs.TOXIC_FROM).select("doc_id.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_dedup.keep_first(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of the remaining documents."""
    return packing.pack(docs, jobs.tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    target = new_run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
