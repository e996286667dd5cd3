"""Laws of the column rules, checked on generated values in one Spark job each."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermart.functions import clean_email, clean_phone, parse_items, strict_date, to_id, week_start
from tests import bruteforce as bf

PHONE_CHARS = st.sampled_from(list(' "+-0123456789nNaA/uUlL\t.x'))
EMAIL_CHARS = st.sampled_from(list(" @.abcXYZ019_%+-\téK\n"))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(PHONE_CHARS, max_size=14), min_size=1, max_size=60))
def test_phone_cleaning_is_idempotent_and_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p string")
    rows = df.select("p", clean_phone("p").alias("c"), clean_phone(clean_phone("p")).alias("cc")).collect()
    for r in rows:
        assert r.c == r.cc
        assert r.c == bf.clean_phone(r.p)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(EMAIL_CHARS, max_size=16), min_size=1, max_size=60))
def test_email_cleaning_ignores_case(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "e string")
    rows = df.select("e", clean_email("e").alias("c"), clean_email(F.upper("e")).alias("cu")).collect()
    for r in rows:
        assert r.c == bf.clean_email(r.e)
        if r.e.upper().lower() == r.e.lower():
            assert r.c == r.cu


@settings(max_examples=5, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)),
                min_size=1, max_size=80))
def test_week_start_laws(spark, dates):
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    for r in df.select("d", week_start("d").alias("w")).collect():
        assert r.w.weekday() == 0 and r.w <= r.d and (r.d - r.w).days < 7


def test_week_start_golden_days(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 29),), (dt.date(2024, 12, 30),), (dt.date(2025, 1, 1),)],
                               "d date")
    assert [r.w for r in df.select(week_start("d").alias("w")).collect()] == [
        dt.date(2024, 12, 23), dt.date(2024, 12, 30), dt.date(2024, 12, 30)]


def test_strict_reads_on_odd_text(spark):
    # Made-up odd values for the readers.
    ids = ["007", "7", " 12 ", "12\n", "-5", "12.5", "1e3", "x", "", "1" * 39, "1.5"]
    dates = ["2024-01-05", "2024-1-5", "2024-02-30", "0000-00-00", " 2024-01-05", "2024-01-05 10:00", ""]
    got_ids = [r[0] for r in spark.createDataFrame([(v,) for v in ids], "s string")
               .select(to_id("s")).collect()]
    assert got_ids == [bf.to_decimal(v, 0, 38) for v in ids]
    got_dates = [r[0] for r in spark.createDataFrame([(v,) for v in dates], "s string")
                 .select(strict_date("s")).collect()]
    assert got_dates == [bf.strict_date(v) for v in dates]


def test_item_json_is_strict(spark):
    # Made-up item texts: trailing text, repeated keys and NaN are rejected.
    texts = ['[{"a":1}]', ' [1] ', '[1] x', '[1], 2', '{"a":1,"a":2}', 'null', 'NaN', '', '[', '[]']
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "s string")
           .select(parse_items("s").isNotNull()).collect()]
    assert got == [bf.parse_items(t)[0] for t in texts]


def test_exponent_numbers_read_as_plain_text(spark):
    from pyspark.sql import functions as F
    from ordermart.functions.columns import field_text, line_revenue
    rows = spark.createDataFrame([('{"q":1e7}',), ('{"q":1e3}',), ('{"q":1.5e1}',), ('{"q":"1.0E7"}',), ('{"q":3}',)], "t string")
    assert [r[0] for r in rows.select(field_text(F.parse_json("t"), "q")).collect()] == ["10000000", "1000", "15", "1.0E7", "3"]
    large = spark.range(1).select(F.lit("9" * 18).cast("decimal(18,0)").alias("q"), F.lit("1000000.00").cast("decimal(18,2)").alias("p"))
    assert large.select(line_revenue("q", "p")).first()[0] is None
