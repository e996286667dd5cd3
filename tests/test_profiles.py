"""Raw-text profiles against plain-Python restatements and their failure rules."""

from __future__ import annotations

import json
import os

import pytest

from ordermart import jobs
from ordermart.operators import models, reports
from ordermart.schema import RAW_SCHEMA

# Made-up raw rows: repeated products, a 0.01 difference, a bad total and a tie.
ROWS = [
    ("1", "Ann", "NULL", "a@x.test", "1", "2024-05-27", "30.00",
     '[{"product_id":"A","product_name":"a","quantity":1,"price":10},{"product_id":" A ","product_name":"a","quantity":2,"price":10}]'),
    ("2", "Bo", '"123456"', "bad", "2", "2024-05-28", "30.01",
     '[{"product_id":"B","product_name":"b","quantity":3,"price":"10.00"}]'),
    ("3", "Cy", "+1", "C@X.TEST", "3", "2024-06-03", "abc",
     '[{"product_id":"C","product_name":"c","quantity":1,"price":1}]'),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, RAW_SCHEMA)


def test_verify_reports_agree_with_profile(raw):
    m = models.build_models(raw)
    flagged = {r.product_id: r.weeks_as_top_seller for r in reports.verify_top_seller_weeks(m.agg_weekly_product).collect()}
    # Trimmed codes merge "A" and " A " into A with 30, which ties B.
    assert flagged == {"A": 1, "B": 1, "C": 1}
    detail = reports.verify_week_detail(m, "2024-05-27").collect()
    assert [r.product_id for r in detail] and {r.product_id for r in detail} == {"A", "B"}
    counts = {r.object_name: r.row_count for r in reports.verify_row_counts(m).collect()}
    assert counts == {"raw": 3, "customers": 3, "products": 3, "orders": 3, "items": 4}


def test_reports_of_weeks_and_missing_contacts(raw):
    m = models.build_models(raw)
    weekly, customers = m.agg_weekly_product.collect(), m.dim_customer.collect()
    assert tuple(reports.verify_weekly_coverage(m.agg_weekly_product).first()) == (
        len({r.week_start for r in weekly if r.week_start}), len(weekly))
    missing = tuple(sum(r[c] is None for r in customers) for c in ("customer_phone", "customer_email"))
    assert tuple(reports.verify_missing_contacts(m.dim_customer).first()) == missing and sum(missing)


def test_profile_jobs_run_on_delivered_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    assert jobs.snapshot_profile(spark, folder).count() == 1
    exact = jobs.profile_source_summary(spark, folder).first()
    approx = jobs.profile_source_summary_approx(spark, folder).first()
    assert abs(approx.orders_estimate - exact.orders) <= 0.02 * exact.orders
    assert abs(approx.customers_estimate - exact.customers) <= 0.02 * exact.customers


def test_snapshot_profile_agrees_with_dedicated_jobs(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    p = jobs.snapshot_profile(spark, folder).first()
    summary = jobs.profile_source_summary(spark, folder).first()
    assert (p.orders, p.distinct_orders, p.customers) == (summary.source_rows, summary.orders,
                                                           summary.customers)
    assert (p.date_min, p.date_max) == (summary.first_order, summary.last_order)
    assert p.invalid_emails == jobs.profile_invalid_emails(spark, folder).first().invalid_emails
    contacts = jobs.contact_defect_counts(spark, folder).first()
    assert p.phone_sentinels == contacts.sentinel_phone_rows
    repeats = jobs.duplicate_product_orders(spark, folder).first()
    assert p.duplicate_product_orders == repeats.orders_repeating_a_product
    assert p.line_items == jobs.stg_order_items(spark, folder).count()
    published = [r for r in jobs.snapshot_load(spark, folder).collect() if r.published]
    assert p.sha256 == max(published, key=lambda r: r.file_name).sha256
