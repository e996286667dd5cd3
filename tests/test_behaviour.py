"""Buying behaviour against plain-Python restatements, on built and on given rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from ordermart import jobs
from ordermart.operators import behaviour, identities, models
from ordermart.schema import RAW_SCHEMA
from ordermart.session import new_run_folder
from ordermart.streaming.bursts import BurstState
from tests.bruteforce import clean_email, clean_phone


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def lines(spark, folder):
    return models.build_models(jobs.raw_orders(spark, folder)).fct_order_items.collect()


def _pairs(held):
    """Expected rows from order -> set of products."""
    single = Counter(p for products in held.values() for p in products)
    both = Counter(pair for products in held.values() for pair in combinations(sorted(products), 2))
    return {pair: (n, single[pair[0]], single[pair[1]], pytest.approx(n * len(held) / (single[pair[0]] * single[pair[1]])))
            for pair, n in both.items()}


def test_products_bought_together(spark, folder, lines):
    held = defaultdict(set)
    for r in lines:
        if r.order_id is not None and r.product_id is not None:
            held[r.order_id].add(r.product_id)
    found = {tuple(r[:2]): tuple(r[2:]) for r in jobs.products_bought_together(spark, folder).collect()}
    assert len(found) > 1000 and found == _pairs(held)


def test_pairs_of_a_very_long_order(spark):
    held = {1: {f"p{i}" for i in range(1500)}, 2: {"p1", "p2", "P1"}, 3: {"p7"}}
    rows = [(o, p) for o, products in held.items() for p in products] * 2 + [(None, "p1"), (4, None)]
    found = behaviour.products_bought_together(spark.createDataFrame(rows, "order_id int, product_id string"))
    assert {tuple(r[:2]): tuple(r[2:]) for r in found.collect()} == _pairs(held)


def test_customer_retention(spark, folder, lines):
    orders = [r for r in models.build_models(jobs.raw_orders(spark, folder)).fct_orders.collect()
              if r.customer_id is not None and r.order_date is not None]
    def monday(day):
        return day - dt.timedelta(days=day.weekday())

    cohort = {}
    for r in orders:
        cohort[r.customer_id] = min(cohort.get(r.customer_id, dt.date.max), monday(r.order_date))
    size, active, revenue = Counter(cohort.values()), defaultdict(set), {}
    for r in orders:
        first = cohort[r.customer_id]
        active[first, (monday(r.order_date) - first).days // 7].add(r.customer_id)
    for r in lines:
        if r.customer_id is not None and r.order_date is not None and r.line_revenue is not None:
            key = cohort[r.customer_id], (monday(r.order_date) - cohort[r.customer_id]).days // 7
            revenue[key] = revenue.get(key, 0) + r.line_revenue
    found = {tuple(r[:2]): tuple(r[2:]) for r in jobs.customer_retention(spark, folder).collect()}
    assert found == {k: (size[k[0]], len(own), pytest.approx(len(own) / size[k[0]]), revenue.get(k)) for k, own in active.items()}


def test_price_changes(spark, folder, lines):
    once = {}
    for r in lines:
        key = r.product_id, r.order_date, r.order_id, r.line_number
        if None not in (*key, r.unit_price):
            once[key] = max(r.unit_price, once.get(key, r.unit_price))
    expected, before = {}, None
    for key in sorted(once):
        if before and before[0] == key[0] and once[before] != once[key]:
            old = once[before]
            expected[key] = before[1], old, once[key], pytest.approx(float(once[key] / old - 1)) if old else None
        before = key
    found = {tuple(r[:4]): tuple(r[4:]) for r in jobs.price_changes(spark, folder).collect()}
    assert len(found) > 100 and found == expected


def test_a_price_after_zero_has_no_ratio(spark):
    rows = [("a", dt.date(2024, 1, d), 1, 0, Decimal(p)) for d, p in ((1, 0), (2, 3), (3, 3))]
    lines = spark.createDataFrame(rows, "product_id string, order_date date, order_id int, line_number int, unit_price decimal(18,2)")
    assert [tuple(r[4:]) for r in behaviour.price_changes(lines).collect()] == [(dt.date(2024, 1, 1), Decimal(0), Decimal(3), None)]


def test_price_changes_read_the_lines_once(spark):
    lines = spark.range(40).selectExpr("'A' product_id", "date'2024-01-01' order_date", "id order_id", "explode(array(0, 1)) line_number",
                                       "cast(id % 2 + 1 as decimal(18,2)) unit_price")
    found = behaviour.price_changes(lines)
    assert found.count() == 39
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def orders(spark, folder):
    return models.stg_orders(jobs.raw_orders(spark, folder)).drop("order_items").collect()


def test_customer_identities(spark, folder, orders):
    root = {r.customer_id: r.customer_id for r in orders if r.customer_id is not None}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    holder = {}
    for r in orders:
        for contact in (("phone", clean_phone(r.customer_phone)), ("email", clean_email(r.customer_email))):
            if r.customer_id is not None and contact[1] is not None:
                a, b = find(r.customer_id), find(holder.setdefault(contact, r.customer_id))
                root[max(a, b)] = min(a, b)
    size = Counter(map(find, root))
    found = {r.customer_id: (r.identity_id, r.customers) for r in jobs.customer_identities(spark, folder).collect()}
    assert max(size.values()) > 1 and found == {c: (find(c), size[find(c)]) for c in root}


def test_long_chains_and_stars_are_one_component(spark):
    links = [(i, i + 1) for i in range(100)] + [(i, 1000) for i in range(500, 900)] + [(7, 7)]
    found = {r.node: r.root for r in identities.connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert found == {i: 0 for i in range(1, 101)} | {i: 500 for i in (*range(501, 900), 1000)}


def test_order_value_quantiles(spark, folder, orders):
    weeks = defaultdict(list)
    for r in orders:
        if r.order_date is not None and r.order_total is not None:
            weeks[r.order_date - dt.timedelta(days=r.order_date.weekday())].append(r.order_total)
    found = jobs.order_value_quantiles(spark, folder).collect()
    assert {(r.week_start, r.weeks) for r in found} == {(w, n) for w in weeks for n in (1, 4, 13, 52)} and len(found) == 4 * len(weeks)
    for r in found:
        values = [v for back in range(r.weeks) for v in weeks.get(r.week_start - dt.timedelta(days=7 * back), ())]
        assert r.orders == len(values) and r.p50 <= r.p90 <= r.p99
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(v < value for v in values) <= (q + 0.01) * len(values)
            assert sum(v <= value for v in values) >= (q - 0.01) * len(values)


def _bursts(orders):
    dates, out = defaultdict(lambda: defaultdict(set)), {}
    for r in orders:
        if None not in (r.customer_id, r.order_id, r.order_date):
            dates[r.customer_id][r.order_date].add(r.order_id)
    for customer, days in dates.items():
        runs = []
        for day in sorted(days):
            if not runs or (day - runs[-1][1]).days > 7:
                runs.append([day, day, set()])
            runs[-1][1] = day
            runs[-1][2] |= days[day]
        out |= {(customer, first): (last, len(ids)) for first, last, ids in runs if len(ids) > 1}
    return out


def test_bursts_of_a_stream(spark, folder, orders):
    found = {tuple(r[:2]): tuple(r[2:]) for r in jobs.order_bursts_stream(spark, folder).collect()}
    assert found and found == _bursts(orders)


def test_late_and_replayed_batches_join_bursts(spark):
    rows = [("1", i, f"2024-01-{d:02}") for i, d in enumerate((1, 15, 22, 8, 30, 1))] + [("2", 9, "2024-01-01"), ("x", 10, "2024-01-01")]
    raw = spark.createDataFrame([(c, "n", "", "", str(i), day, "1", "[]") for c, i, day in rows], RAW_SCHEMA)
    state = BurstState(spark, new_run_folder(spark, "tests"), buckets=2)
    assert state.table().count() == 0
    for number, ids in enumerate([["none"], ["1", "0", "9", "10"], ["2"], ["2"], ["3", "4", "5"]]):
        seen = raw.where(raw.order_id.isin(ids))
        for _ in range(2):  # each batch is replayed once
            state.process_batch(seen, number)
    assert [tuple(map(str, r)) for r in state.table().collect()] == [("1", "2024-01-01", "2024-01-22", "5")]


def test_forecast_beats_repeating_the_last_week(spark, data_root):
    weekly = jobs.weekly_top_sellers(spark, os.path.join(data_root, "sf0.1")).where("week_start is not null").cache()
    last = weekly.agg({"week_start": "max"}).first()[0] - dt.timedelta(days=28)
    found = behaviour.sales_forecast(weekly.where(weekly.week_start <= last)).collect()
    sold = {(r.product_id, r.week_start): float(r.units_sold or 0) for r in weekly.collect()}
    assert {r.week_start for r in found} == {last + dt.timedelta(days=7 * n) for n in (1, 2, 3, 4)}
    assert {r.product_id for r in found} == {p for p, w in sold if last - dt.timedelta(days=7 * 52) < w <= last}
    missed = sum(abs(r.units_forecast - sold.get((r.product_id, r.week_start), 0)) for r in found)
    repeated = sum(abs(sold.get((r.product_id, last), 0) - sold.get((r.product_id, r.week_start), 0)) for r in found)
    assert missed < 0.9 * repeated
    assert behaviour.sales_forecast(weekly.limit(0)).count() == 0


def test_an_empty_table_gives_no_rows(spark, data_root):
    folder = new_run_folder(spark, "tests")
    spark.createDataFrame([], RAW_SCHEMA).write.parquet(f"{folder}/order_rows.parquet")
    jobs.snapshot_files(spark, os.path.join(data_root, "sf0.001")).limit(0).write.parquet(f"{folder}/snapshot_files.parquet")
    for job in (jobs.products_bought_together, jobs.customer_retention, jobs.price_changes, jobs.customer_identities,
                jobs.order_value_quantiles, jobs.sales_forecast, jobs.order_quarantine, jobs.order_bursts_stream,
                jobs.weekly_restatements, jobs.daily_refresh_runs, jobs.order_archive, jobs.customer_history):
        assert job(spark, folder).count() == 0, job.__name__
