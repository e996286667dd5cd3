"""Models and the weekly top-seller table against plain-Python restatements."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.operators import models
from tests import bruteforce as bf


def norm(values) -> tuple:
    """Comparable text form of a row, NULLs as empty text."""
    return tuple("" if v is None else str(v) for v in values)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table_set(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def raw_rows(spark, table_set):
    return [r.asDict() for r in jobs.raw_orders(spark, table_set).collect()]


@pytest.fixture(scope="module")
def expected(raw_rows):
    orders = bf.stg_orders(raw_rows)
    lines = bf.stg_order_items(orders)
    products = bf.dim_product(lines)
    return dict(orders=orders, lines=lines, products=products,
                customers=bf.latest_customers(orders),
                weekly=bf.weekly_top_sellers(lines, products))


def test_stg_orders_keeps_every_row(spark, table_set, raw_rows, expected):
    got = jobs.stg_orders(spark, table_set).select(
        "customer_id", "customer_name", "order_id", "order_date", "order_total",
        F.col("order_items").isNull().alias("bad")).collect()
    assert len(got) == len(raw_rows)
    want = [(o["customer_id"], o["customer_name"], o["order_id"], o["order_date"],
             o["order_total"], not o["items_ok"]) for o in expected["orders"]]
    assert sorted(map(norm, got)) == sorted(map(norm, want))


def test_stg_order_items(spark, table_set, expected):
    cols = ["order_id", "line_number", "order_item_id", "customer_id", "order_date", "product_id",
            "product_name", "quantity", "unit_price", "line_revenue"]
    got = jobs.stg_order_items(spark, table_set).select(*cols).collect()
    want = [tuple(ln[c] for c in cols) for ln in expected["lines"]]
    assert len(got) == len(want)
    assert sorted(map(norm, got)) == sorted(map(norm, want))


def test_dim_product(spark, table_set, expected):
    got = {r.product_id: r.product_name for r in jobs.dim_product(spark, table_set).collect()}
    assert got == expected["products"]


def test_stg_customers(spark, table_set, expected):
    got = {r.customer_id: (r.customer_name, r.customer_phone, r.customer_email)
           for r in jobs.stg_customers(spark, table_set).collect()}
    want = {k: (v["customer_name"], v["customer_phone"], v["customer_email"])
            for k, v in expected["customers"].items()}
    assert got.keys() == want.keys()
    mismatched = [k for k in want if got[k] != want[k]]
    assert not mismatched


def test_weekly_top_sellers(spark, table_set, expected):
    df = jobs.weekly_top_sellers(spark, table_set)
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "date", "string", "string", "decimal(28,0)", "bigint", "decimal(30,2)", "int"]
    got = {(r.week_start, r.product_id): dict(
        product_name=r.product_name, units_sold=r.units_sold, order_count=r.order_count,
        revenue=r.revenue, is_top_seller=r.is_top_seller) for r in df.collect()}
    assert got == expected["weekly"]


def test_weekly_golden_ties_and_new_year(spark):
    """Ties all lead; 2024-12-30 and 2025-01-01 share the week of 2024-12-30."""
    rows = [(1, "2024-12-29", "A", 1, "10"), (1, "2024-12-29", "A", 1, "10"),
            (2, "2024-12-29", "B", 1, "20"), (3, "2024-12-29", "C", 1, "5"),
            (4, "2024-12-30", "C", 3, "15"), (5, "2025-01-01", "C", 1, "5")]
    lines = spark.createDataFrame(rows, "order_id int, order_date string, product_id string, "
                                        "quantity int, line_revenue string").select(
        F.col("order_id").cast("decimal(38,0)").alias("order_id"),
        F.to_date("order_date").alias("order_date"), "product_id",
        F.col("quantity").cast("decimal(18,0)").alias("quantity"),
        F.col("line_revenue").cast("decimal(20,2)").alias("line_revenue"))
    products = spark.createDataFrame([("A", "Alpha"), ("B", "Beta"), ("C", "Gamma")],
                                     "product_id string, product_name string")
    got = sorted(tuple(r) for r in models.agg_weekly_product(lines, products).collect())
    d = dt.date
    assert got == [
        (d(2024, 12, 23), "A", "Alpha", Decimal(2), 1, Decimal("20.00"), 1),
        (d(2024, 12, 23), "B", "Beta", Decimal(1), 1, Decimal("20.00"), 1),
        (d(2024, 12, 23), "C", "Gamma", Decimal(1), 1, Decimal("5.00"), 0),
        (d(2024, 12, 30), "C", "Gamma", Decimal(4), 2, Decimal("20.00"), 1),
    ]


def test_odd_tables_run(spark, data_root):
    odd = os.path.join(data_root, "odd")
    assert jobs.weekly_top_sellers(spark, odd).count() > 0


def test_weekly_order_count_estimates_within_five_percent(spark, sf):
    exact = {(r.week_start, r.product_id): (r.order_count, r.revenue)
             for r in jobs.weekly_top_sellers(spark, sf).collect()}
    approx = {(r.week_start, r.product_id): (r.order_count_estimate, r.revenue)
              for r in jobs.weekly_order_count_approx(spark, sf).collect()}
    assert approx.keys() == exact.keys()
    for key, (count, revenue) in exact.items():
        assert abs(approx[key][0] - count) <= 0.05 * count
        assert approx[key][1] == revenue


def test_latest_order_per_customer(spark, table_set, expected):
    best = {}
    for o in expected["orders"]:
        key = bf._rank_key(o["order_date"], o["order_id"])
        k = o["customer_id"]
        n = best.get(k, (None, None, 0))[2] + 1
        if k not in best or key > bf._rank_key(*best[k][:2]):
            best[k] = (o["order_date"], o["order_id"], n)
        else:
            best[k] = (*best[k][:2], n)
    got = {r.customer_id: (r.order_date, r.order_id, r.orders)
           for r in jobs.latest_order_per_customer(spark, table_set).collect()}
    assert got == best


def test_duplicate_staged_ids(spark, table_set, expected):
    from collections import Counter
    counts = Counter(str(o["order_id"]) for o in expected["orders"] if o["order_id"] is not None)
    want = {k: n for k, n in counts.items() if n > 1}
    got = {r.key_value: r.n for r in jobs.duplicate_keys(spark, table_set).collect()
           if r.relation == "stg_orders"}
    assert got == want


def test_order_total_mismatches(spark, table_set, expected):
    from decimal import Decimal
    sums, has = {}, set()
    for ln in expected["lines"]:
        if ln["order_id"] is None:
            continue
        has.add(ln["order_id"])
        if ln["line_revenue"] is not None:
            sums[ln["order_id"]] = sums.get(ln["order_id"], Decimal(0)) + ln["line_revenue"]
    want = []
    for o in expected["orders"]:
        k, total = o["order_id"], o["order_total"]
        item = sums.get(k) if k in has else None
        if k not in has or item is None or total is None or abs(total - item) > Decimal("0.01"):
            want.append(norm((k, total, item)))
    got = [norm(tuple(r)) for r in jobs.order_total_mismatches(spark, table_set).collect()]
    assert sorted(got) == sorted(want)


def test_items_not_arrays(spark, table_set, expected):
    want = sorted(norm((o["order_id"],)) for o in expected["orders"]
                  if not o["items_ok"] or not isinstance(o["items"], list) or not o["items"])
    got = sorted(norm(tuple(r)) for r in jobs.items_not_arrays(spark, table_set).collect())
    assert got == want


def test_item_contract_violations(spark, table_set, expected):
    import re
    whole, money = re.compile(r"[0-9]+([.]0+)?"), re.compile(r"[0-9]+([.][0-9]{1,2})?")

    def good_text(item, key):
        v = item.get(key)
        return isinstance(v, str) and v.strip(" ") != ""

    def ok(item):
        if not isinstance(item, dict):
            return False
        q, p = bf.field(item, "quantity"), bf.field(item, "price")
        qd = bf.to_decimal(q, 0, 18)
        return (good_text(item, "product_id") and good_text(item, "product_name")
                and q is not None and bool(whole.fullmatch(q)) and qd is not None and qd > 0
                and p is not None and bool(money.fullmatch(p)) and bf.to_decimal(p, 2, 18) is not None)

    want = sorted(norm((o["order_id"], i)) for o in expected["orders"]
                  if o["items_ok"] and isinstance(o["items"], list)
                  for i, item in enumerate(o["items"]) if not ok(item))
    got = sorted(norm(tuple(r)) for r in jobs.item_contract_violations(spark, table_set).collect())
    assert got == want


def test_product_name_history(spark, table_set, expected):
    groups = {}
    for ln in expected["lines"]:
        g = groups.setdefault((ln["product_id"], ln["product_name"]), [None, None, 0])
        d = ln["order_date"]
        if d is not None:
            g[0] = d if g[0] is None else min(g[0], d)
            g[1] = d if g[1] is None else max(g[1], d)
        g[2] += 1
    got = {(r.product_id, r.product_name): (r.first_order_date, r.last_order_date, r.lines, r.is_current)
           for r in jobs.product_name_history(spark, table_set).collect()}
    want = {k: (a, b, n, expected["products"].get(k[0], object()) == k[1] and k[0] in expected["products"])
            for k, (a, b, n) in groups.items()}
    assert got == want


def test_weekly_totals_laws(spark, table_set):
    from decimal import Decimal
    rows = {}
    for r in jobs.weekly_top_sellers(spark, table_set).collect():
        units, revenue, orders = rows.get(r.week_start, (None, None, 0))
        if r.units_sold is not None:
            units = (units or Decimal(0)) + r.units_sold
        if r.revenue is not None:
            revenue = (revenue or Decimal(0)) + r.revenue
        rows[r.week_start] = (units, revenue, orders + r.order_count)
    totals = {r.week_start: r for r in jobs.weekly_revenue_totals(spark, table_set).collect()}
    assert totals.keys() == rows.keys()
    for week, (units, revenue, orders) in rows.items():
        t = totals[week]
        assert (t.units_sold, t.revenue) == (units, revenue)
        assert t.order_count <= orders


def test_revenue_reconciliation_law(spark, table_set):
    from decimal import Decimal
    r = jobs.revenue_reconciliation(spark, table_set).first()
    zero = Decimal(0)
    assert (r.line_revenue or zero) == (r.weekly_revenue or zero) + (r.unmatched_revenue or zero)
    assert r.header_total is not None


def test_repartitioning_changes_nothing_and_every_week_has_a_leader(spark, table_set):
    raw = jobs.raw_orders(spark, table_set)

    def weekly(df):
        return sorted(norm(tuple(r)) for r in models.build_models(df).agg_weekly_product.collect())

    base = weekly(raw)
    assert weekly(raw.repartition(3)) == base == weekly(raw.repartition(11, "customer_id"))
    leaders, revenue_weeks = set(), set()
    for r in models.build_models(raw).agg_weekly_product.collect():
        if r.revenue is not None:
            revenue_weeks.add(r.week_start)
        if r.is_top_seller == 1:
            leaders.add(r.week_start)
    assert revenue_weeks <= leaders


@pytest.mark.parametrize("name", ["dim_customer", "dim_product", "fct_orders", "fct_order_items"])
def test_mart_table_replaces_the_previous_build(spark, data_root, name):
    job = getattr(jobs, name)
    job(spark, os.path.join(data_root, "sf0.001"))
    odd = os.path.join(data_root, "odd")
    returned = sorted(map(norm, job(spark, odd).collect()))
    assert returned == sorted(map(norm, spark.table(f"marts.{name}").collect()))
    assert returned == sorted(map(norm, getattr(models.build_models(jobs.raw_orders(spark, odd)), name).collect()))
    described = spark.sql(f"DESCRIBE TABLE EXTENDED marts.{name}").collect()
    assert all(r.comment for r in described[:len(spark.table(f"marts.{name}").columns)])
    assert any(r.col_name == "Comment" and r.data_type for r in described)


def test_latest_line_per_product(spark, table_set, expected):
    best, lines = {}, {}
    for ln in expected["lines"]:
        key = (ln["order_date"] or dt.date.min, -1 if ln["order_id"] is None else ln["order_id"], ln["line_number"])
        code = ln["product_id"]
        best[code], lines[code] = max(best.get(code, key), key), lines.get(code, 0) + 1
    got = {r.product_id: ((r.order_date or dt.date.min, -1 if r.order_id is None else r.order_id, r.line_number), r.lines)
           for r in jobs.latest_line_per_product(spark, table_set).collect()}
    assert got == {k: (best[k], lines[k]) for k in best}


def test_order_count_leaders_and_tied_weeks(spark, table_set, expected):
    highest, top = {}, {}
    for (week, code), row in expected["weekly"].items():
        highest[week] = max(highest.get(week, 0), row["order_count"])
        if row["is_top_seller"]:
            top.setdefault(week, []).append(code)
    got = {(r.week_start, r.product_id): r.is_leader for r in jobs.weekly_order_count_leaders(spark, table_set).collect()}
    assert got == {k: int(r["order_count"] == highest[k[0]]) for k, r in expected["weekly"].items()}
    tied = {r.week_start: (r.leaders, sorted(r.product_ids)) for r in jobs.tied_top_seller_weeks(spark, table_set).collect()}
    assert tied == {w: (len(c), sorted(c)) for w, c in top.items() if len(c) > 1}


def test_weekly_table_reads_the_rows_once(spark, sf):
    plan = jobs.weekly_top_sellers(spark, sf)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
