"""Split a raw snapshot into clean orders and quarantined rows with reasons.

Every distinct row is judged once and written once, into one of two tables.
Marts built from the accepted orders pass all data checks.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import to_id, to_money, with_parsed_items
from ordermart.operators.checks import MONEY_TOLERANCE, breaks_raw_contract, judged_items, quality_report
from ordermart.plans.marts import Build, mart_build
from ordermart.schema import RAW_COLUMNS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Split:
    """The two written tables, and the marts and checks of the accepted orders."""

    accepted: DataFrame
    quarantined: DataFrame
    build: Build
    checks: DataFrame


def judge_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with ``copies`` and ``reasons`` (comma-joined, empty when accepted).

    Reasons, in this order: order (the raw contract or an unreadable id), items
    (no array of items), line (an item breaks its contract), total (the lines
    do not add up to the header), repeated_id (another row has the same order
    number).
    """
    rows = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    parsed = with_parsed_items(rows, "order_items", "_items")
    typed = parsed.select(*RAW_COLUMNS, "copies", to_id("order_id").alias("_id"), to_money("order_total").alias("_total"),
                          F.coalesce(judged_items("_items"), F.array()).alias("_lines"))
    money = "decimal(38,2)"
    lines_total = F.aggregate("_lines", F.lit(0).cast(money), lambda total, line: (total + line.revenue).cast(money))
    off = F.coalesce(F.abs(F.col("_total") - lines_total) > F.lit(MONEY_TOLERANCE).cast("decimal(3,2)"), F.lit(True))
    # Rows without a readable number cannot repeat one; they skip the join, so
    # however many there are they never gather in one join partition.
    judged = typed.select(*RAW_COLUMNS, "copies", "_id", F.array(
        F.when(breaks_raw_contract() | to_id("customer_id").isNull() | F.col("_id").isNull(), "order"),
        F.when(F.size("_lines") == 0, "items"),
        F.when(F.exists("_lines", lambda line: ~line.good), "line"),
        F.when((F.size("_lines") > 0) & off, "total")).alias("_reasons")).checkpoint()
    repeated = (judged.where("_id is not null").groupBy("_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                .select("_id", F.lit("repeated_id").alias("_repeated")))
    named = judged.where("_id is not null").join(repeated, "_id", "left")
    unnamed = judged.where("_id is null").withColumn("_repeated", F.lit(None).cast("string"))
    return named.unionByName(unnamed).select(
        *RAW_COLUMNS, "copies", F.concat_ws(",", "_reasons", "_repeated").alias("reasons"))


def split_orders(spark: SparkSession, raw: DataFrame, location: str, database: str = "accepted_marts") -> Split:
    """Write accepted and quarantined rows as two tables under ``location``, build
    the marts from the accepted orders and run all data checks on them."""
    folder = f"{location.rstrip('/')}/orders"
    (judge_rows(raw).withColumn("verdict", F.when(F.col("reasons") == "", "accepted").otherwise("quarantined"))
     .write.partitionBy("verdict").parquet(folder))
    judged = spark.read.schema("verdict string, copies bigint, reasons string, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)).parquet(folder)
    accepted = judged.where("verdict = 'accepted'").select(*RAW_COLUMNS)
    build = mart_build(spark, accepted, f"{location.rstrip('/')}/marts", database)
    quality_report(build.models).write.parquet(f"{build.folder}/_quality_report")
    checks = spark.read.parquet(f"{build.folder}/_quality_report")
    for row in checks.where("status = 'fail'").collect():
        log.warning("data check failed on accepted orders: %s (%d)", row.check_name, row.failures)
    return Split(accepted, judged.where("verdict = 'quarantined'").select(*RAW_COLUMNS, "copies", "reasons"), build, checks)
