"""Daily runs, restated weeks and quarantined orders."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from ordermart import jobs
from ordermart.operators import checks, models
from ordermart.plans import quarantine
from ordermart.plans.archive import OrderArchive, customer_history
from ordermart.schema import RAW_SCHEMA
from ordermart.session import new_run_folder
from tests.test_loader import files_df, snapshot


def text(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@pytest.fixture
def deliveries(spark):
    """Five days: bad, one order, bad, two files of which the last counts, its bytes again."""
    files = [("a.csv", 1, b"bad"), ("b.csv", 2, snapshot(1)), ("c.csv", 3, b"bad"), ("d.csv", 4, snapshot(2)),
             ("d2.csv", 4, snapshot(3, 4)), ("e.csv", 5, snapshot(3, 4))]
    return spark.createDataFrame([(name, dt.datetime(2024, 1, day, 12), bytearray(content)) for name, day, content in files],
                                 "file_name string, delivered_at timestamp, content binary")


EXPECTED = [("2024-01-01", 1, 1, None, None), ("2024-01-02", 1, 0, "b.csv", 1), ("2024-01-03", 1, 1, "b.csv", 1),
            ("2024-01-04", 2, 0, "d2.csv", 2), ("2024-01-05", 1, 0, "e.csv", 2)]


def shown(audit):
    return [(str(r.run_date), r.files, r.rejected, r.file_name, r.orders) for r in audit.orderBy("run_date").collect()]


def test_restatements_match_a_comparison_of_whole_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    report = {r.file_name: r for r in jobs.snapshot_validate_only(spark, folder).collect()}
    files = jobs.snapshot_files(spark, folder)
    valid = [r.file_name for r in files.select("file_name", "delivered_at").orderBy("delivered_at", "file_name").collect()
             if report[r.file_name].valid]
    weekly = []
    for name in valid:
        raw = jobs.csv_strict_scan(spark, folder).where(f"file_name = '{name}'")
        weekly.append({(r.week_start, r.product_id): (r.units_sold, r.order_count, r.revenue, r.is_top_seller)
                       for r in models.build_models(raw).agg_weekly_product.collect()})
    expected = {}
    for name, old, new in zip(valid[1:], weekly, weekly[1:]):
        for key in old.keys() | new.keys():
            if old.get(key) != new.get(key):
                kind = "added" if key not in old else "removed" if key not in new else "changed"
                pairs = zip(old.get(key, (None,) * 4), new.get(key, (None,) * 4))
                expected[name, *key] = kind, *[v for pair in pairs for v in pair]
    assert {tuple(r[:3]): tuple(r[3:]) for r in jobs.weekly_restatements(spark, folder).collect()} == expected


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_quarantine_splits_all_rows_and_accepted_orders_pass_every_check(spark, data_root, name):
    folder = os.path.join(data_root, name)
    raw = jobs.raw_orders(spark, folder)
    split = quarantine.split_orders(spark, raw, new_run_folder(spark, "tests"), "tests_accepted")
    rows = Counter(tuple(r) for r in raw.collect())
    held = {tuple(r[:8]): (r.copies, r.reasons.split(",")) for r in split.quarantined.collect()}
    accepted = [tuple(r) for r in split.accepted.collect()]
    assert len(accepted) == len(set(accepted)) > 100 and set(accepted) | held.keys() == set(rows) and not set(accepted) & held.keys()
    assert all(rows[row] == copies for row, (copies, _) in held.items())
    assert split.checks.count() == 65 and split.checks.where("status = 'fail'").count() == 0

    def having(reason):
        return {row for row, (_, reasons) in held.items() if reason in reasons}

    assert {tuple(r) for r in checks.raw_contract_violations(raw).collect()} <= having("order")
    assert sum(rows[row] for row in having("items")) == checks.items_not_arrays(models.stg_orders(raw)).count()
    by_id = defaultdict(set)
    distinct = raw.distinct()
    for r in distinct.selectExpr("*", "try_cast(order_id as decimal(38,0)) as id").collect():
        if r.id is not None:
            by_id[r.id].add(tuple(r[:8]))
    assert having("repeated_id") == {row for own in by_id.values() if len(own) > 1 for row in own}


def test_totals_off_by_more_than_a_cent_are_quarantined(spark):
    def row(i, total, items='[{"product_id":"A","product_name":"a","quantity":1,"price":1}]'):
        return str(i), "Name", "p", "e", str(i), "2024-01-05", total, items  # made-up order

    rows = [row(1, "1.00"), row(2, "1.01"), row(3, "1.02"), row(4, "1.00", "[]"), row(5, "1.00", '[{"product_id":"A"}]'), row(6, "x"), row(1, "1.01")]
    found = quarantine.judge_rows(spark.createDataFrame([*rows, rows[0]], RAW_SCHEMA))
    assert sorted((r.order_id, r.order_total, r.copies, r.reasons) for r in found.collect()) == [
        ("1", "1.00", 2, "repeated_id"), ("1", "1.01", 1, "repeated_id"), ("2", "1.01", 1, ""), ("3", "1.02", 1, "total"),
        ("4", "1.00", 1, "items"), ("5", "1.00", 1, "line,total"), ("6", "x", 1, "order,total")]


def order(i, customer="1", day="2024-01-05", name="Ann", phone="p", email=""):
    # Made-up order record.
    return f'{customer},{name},{phone},{email},{i},{day},1.00,"[{{""product_id"":""A""}}]"'


def test_archive_keeps_every_order_in_its_newest_version(spark):
    def file(*records):
        return "\n".join([",".join(RAW_SCHEMA.fieldNames()), *records]).encode()

    files = files_df(spark, [("a", file(order(1), order(2, name="Old"), order("007"))), ("b", b"bad"),
                             ("c", file(order(2, name="First"), order(2, name=""), order("x"), order(7)))])
    expected = [("1", "Ann", "a", "a", True), ("2", "", "a", "c", False), ("7", "Ann", "a", "c", False)]

    def shown(archive):
        return sorted((str(r.order_id), r.customer_name, r.first_file, r.last_file, r.dropped) for r in archive.table().collect())

    whole = OrderArchive(spark, new_run_folder(spark, "tests"))
    assert whole.table().count() == whole.history().count() == 0
    whole.merge(files)
    assert shown(whole) == expected
    for names in (["a", "b", "c"], ["c", "b", "a"]):
        home = new_run_folder(spark, "tests")
        for name in names:
            OrderArchive(spark, home).merge(files.where(files.file_name == name))
            merges = len(whole.files.list_names(f"{home}/merges"))
        OrderArchive(spark, home).merge(files)
        assert shown(OrderArchive(spark, home)) == expected and text(OrderArchive(spark, home).history()) == text(whole.history())
        assert len(whole.files.list_names(f"{home}/merges")) == merges


def test_customer_details_hold_until_they_change(spark):
    rows = [(1, "1", "Ann", "+1"), (2, "1", "Ann", "+1"), (3, "5", "Ann", "N/A"), (4, "5", "Ann ", "+2"), (5, "9", "Ann", "+1"),
            (6, "3", " Ann", '"+1"'), (7, "8", "Ann", "+2"), (8, "x", "Bo", "")]
    raw = spark.createDataFrame([("1", name, phone, "A@x.test", str(i), f"2024-01-0{day}", "1", "[]") for i, day, name, phone in rows], RAW_SCHEMA)
    found = sorted((r.valid_from.day, r.valid_to and r.valid_to.day, r.customer_name, r.customer_phone, r.customer_email, r.is_current, r.orders)
                   for r in customer_history(raw).collect())
    assert found == [(1, 5, "Ann", "+1", "a@x.test", False, 3), (5, 9, "Ann", "+2", "a@x.test", False, 3), (9, None, "Ann", "+1", "a@x.test", True, 1)]


def test_load_incidents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    ok = {r.attempt_id: r.ok for r in jobs.load_gate(spark, folder).collect()}
    attempts = {r.attempt_id: r for r in spark.read.parquet(f"{folder}/load_attempts.parquet").collect() if r.mode == "load"}
    expected, open_ = [], {}
    for r in sorted(attempts.values(), key=lambda r: (r.file_name, r.requested_at, r.attempt_id)):
        if not ok[r.attempt_id]:
            run = open_.setdefault(r.file_name, [r.file_name, r.attempt_id, r.requested_at, 0, None, None])
            run[3:5] = run[3] + 1, r.raised_error
        elif r.file_name in open_:
            expected.append(tuple([*open_.pop(r.file_name)[:5], r.requested_at]))
    expected += map(tuple, open_.values())
    found = [tuple(r) for r in jobs.load_incidents(spark, folder).collect()]
    assert found and sorted(found, key=lambda r: r[1]) == sorted(expected, key=lambda r: r[1])
