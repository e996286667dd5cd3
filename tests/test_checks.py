"""Every kind of check is seen both passing and failing."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.functions import parse_items
from ordermart.operators import checks, models
from ordermart.schema import RAW_SCHEMA


def items(*lines: str) -> str:
    return "[" + ",".join(lines) + "]"


def line(pid='"A"', name='"Alpha"', qty="1", price="10"):
    return f'{{"product_id":{pid},"product_name":{name},"quantity":{qty},"price":{price}}}'


# Made-up raw rows: the first three are clean, the rest each carry one defect.
CLEAN = [
    ("1", "Ann", '"+1-555-0001"', "ann@example.test", "1", "2024-12-29", "20.00", items(line(), line())),
    ("2", "Bo", "n/a", "BO@Example.TEST ", "2", "2024-12-30", "30.01", items(line('"B"', '"Beta"', '"3"', '"10.00"'))),
    ("1", "Ann", "", "ann@example.test", "3", "2025-01-01", "5.00", items(line('"C"', '"Gamma"', "1", "5"))),
]
DIRTY = [
    ("x", "Cy", "p", "e", "4", "2024-12-29", "1.00", items(line())),             # bad customer id
    ("5", "  ", "p", "e", "5", "2024-02-30", "abc", items(line())),              # blank name, bad date, bad total
    ("6", "Di", "p", "e", "6", "2024-12-29", "1.00", "[1] x"),                   # trailing text
    ("6", "Di", "p", "e", "7", "2024-12-29", "1.00", "{}"),                      # not an array
    ("6", "Di", "p", "e", "8", "2024-12-29", "1.00", items(line(qty="0"))),      # quantity 0
    ("6", "Di", "p", "e", "9", "2024-12-29", "1.00", items(line(pid="12"))),     # numeric code
    ("6", "Di", "p", "e", "10", "2024-12-29", "1.00", items(line(price='"1.005"'))),  # three decimals
    ("6", "Di", "p", "e", "010", "2024-12-29", "1.00", items(line())),           # repeats order 10
]


@pytest.fixture(scope="module")
def clean(spark):
    return models.build_models(spark.createDataFrame(CLEAN, RAW_SCHEMA))


@pytest.fixture(scope="module")
def dirty(spark):
    return models.build_models(spark.createDataFrame(CLEAN + DIRTY, RAW_SCHEMA))


def failures(m) -> dict[str, int]:
    return {r.check_name: r.failures for r in checks.quality_report(m).collect()}


def test_clean_build_passes_all_65(clean):
    report = failures(clean)
    assert len(report) == 65
    assert {k: v for k, v in report.items() if v} == {}


def test_dirty_rows_are_reported(dirty):
    raw = {r.order_id for r in checks.raw_contract_violations(dirty.raw).collect()}
    assert raw == {"4", "5"}
    assert sorted(str(r.order_id) for r in checks.items_not_arrays(dirty.stg_orders).collect()) == ["6", "7"]
    bad_items = {(str(r.order_id), r.line_number)
                 for r in checks.item_contract_violations(dirty.stg_orders).collect()}
    assert bad_items == {("8", 0), ("9", 0), ("10", 0)}
    grain = {(str(r.order_id), r.line_number, r.n)
             for r in checks.order_item_grain_violations(dirty.fct_order_items).collect()}
    assert grain == {("10", 0, 2)}
    dups = {(r.relation, r.key_value) for r in checks.duplicate_keys(dirty).collect()}
    assert ("stg_orders", "10") in dups and ("order_rows", "10") not in dups
    totals = {str(r.order_id) for r in checks.order_total_mismatches(dirty.fct_orders, dirty.fct_order_items).collect()}
    # 0.01 off passes; an unreadable total, no lines, or a bad line fails.
    assert "2" not in totals and {"5", "6", "7", "10"} <= totals


def test_tampered_marts_trip_their_checks(spark, clean):
    weekly = clean.agg_weekly_product
    flagged = weekly.withColumn("is_top_seller", F.lit(2))
    assert {(r.value, r.n) for r in checks.flag_values_outside(flagged).collect()} == {(2, weekly.count())}
    doubled = weekly.unionByName(weekly)
    assert checks.weekly_grain_violations(doubled).count() == weekly.count()
    assert checks.weekly_results_mismatches(clean.fct_order_items, flagged).count() == weekly.count()
    fewer = replace(clean, dim_customer=clean.dim_customer.where("customer_id <> 2"))
    orphans = {(r.relationship, r.key_value) for r in checks.orphan_keys(fewer).collect()}
    assert orphans == {("fct_orders.customer_id", "2"), ("fct_order_items.customer_id", "2")}
    empty = clean.raw.limit(0)
    lost = checks.source_count_mismatches(empty, clean.stg_orders, clean.fct_orders.limit(1),
                                          clean.fct_order_items.limit(1))
    assert {r.entity for r in lost.collect()} == {"orders", "items", "source_empty"}


def test_weekly_flags_ties_and_null_names(clean):
    rows = {(str(r.week_start), r.product_id): (r.revenue, r.is_top_seller)
            for r in clean.agg_weekly_product.collect()}
    assert rows[("2024-12-23", "A")][1] == 1
    assert rows[("2024-12-30", "B")][1] == 1 and rows[("2024-12-30", "C")][1] == 0


def test_not_null_counts_on_delivered_rows(spark, data_root):
    got = jobs.not_null_violations(spark, os.path.join(data_root, "odd")).collect()
    assert len(got) == 43 and all(r.null_rows >= 0 for r in got)


def test_tasks_get_no_more_keys_than_their_memory_should_hold(spark, clean):
    # 40,000 numbered orders, each delivered twice, whose plain keys would shrink to fit few tasks.
    many = spark.range(80_000).select((F.col("id") % 40_000).cast("string").alias("order_id"))
    settings = {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        found = (checks.duplicate_keys(replace(clean, raw=many)).where("relation = 'order_rows' and n = 2")
                 .groupBy(F.spark_partition_id()).count().collect())
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert sum(r["count"] for r in found) == 40_000
    assert max(r["count"] for r in found) < 6_000


def test_judged_items(spark):
    cases = [(line(), True, "10.00"), (line(qty='"2.0"'), True, "20.00"), (line(price="1E+1"), True, "10.00"), ("7", False, None),
             (line(qty="null"), False, None), (line(qty="-1"), False, "-10.00"), (line(pid="12"), False, "10.00")]
    text = spark.createDataFrame([(items(*[c[0] for c in cases]),), ("{}",), (None,)], "text string")
    found = [r.lines for r in text.select(checks.judged_items(parse_items("text")).alias("lines")).collect()]
    assert found[1:] == [None, None]
    assert [(e.good, e.revenue and str(e.revenue)) for e in found[0]] == [c[1:] for c in cases]
