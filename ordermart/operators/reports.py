"""Quick reports over a finished build, for checking the marts by eye."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.models import Models, agg_weekly_product


def verify_row_counts(m: Models) -> DataFrame:
    """Row counts of the raw snapshot and the four mart tables."""
    objects = (("raw", m.raw), ("customers", m.dim_customer), ("products", m.dim_product),
               ("orders", m.fct_orders), ("items", m.fct_order_items))
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("object_name"), "row_count") for name, df in objects])


def verify_weekly_coverage(weekly: DataFrame) -> DataFrame:
    """Distinct non-NULL weeks and week-product rows of the weekly table."""
    return weekly.agg(F.countDistinct("week_start").alias("weeks"),
                      F.count(F.lit(1)).alias("week_product_rows"))


def verify_top_seller_weeks(weekly: DataFrame) -> DataFrame:
    """Weeks each product was flagged top seller, ordered by product code."""
    return (weekly.where(F.col("is_top_seller") == 1)
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("weeks_as_top_seller"))
            .orderBy("product_id"))


def verify_week_detail(m: Models, week: str) -> DataFrame:
    """The weekly rows of one Monday-start week, highest revenue first.

    Only lines dated within that week can contribute, so the date range is
    applied to the lines before they are aggregated; on written fact tables
    it reaches the Parquet reader as a pushed filter. Product names still come
    from the whole dimension.
    """
    first = F.to_date(F.lit(week))
    lines = m.fct_order_items.where((F.col("order_date") >= first)
                                    & (F.col("order_date") <= F.date_add(first, 6)))
    return (agg_weekly_product(lines, m.dim_product)
            .where(F.col("week_start") == first)
            .orderBy(F.col("revenue").desc_nulls_last()))


def verify_missing_contacts(customers: DataFrame) -> DataFrame:
    """Customers whose cleaned phone or email is missing."""
    return customers.agg(F.count_if(F.col("customer_phone").isNull()).alias("missing_phones"),
                         F.count_if(F.col("customer_email").isNull()).alias("missing_emails"))
