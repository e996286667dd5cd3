"""Staging models, dimensions, facts and the weekly top-seller aggregate.

Each model is a function from DataFrames to a DataFrame, so Catalyst sees the
whole chain and prunes columns back to the Parquet scan. Bad values never
remove a row: casts yield NULL and the checks report them.

"Latest row per key" is written as ``max(struct(ordering..., payload...))``
rather than a ``row_number`` window. Spark runs it as a sort aggregate that
combines map-side: each task sorts its own rows by key, and a customer or
product holding a third of all rows reaches the shuffle as one partial row per
task instead of landing whole in one sort. Struct comparison ranks NULL fields below every value,
which is the ordering the models need.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import (
    blank_to_null, clean_email, clean_phone, field_text, items_array, line_revenue,
    strict_date, to_id, to_money, to_quantity, top_seller_flag, week_start, with_parsed_items,
)
from ordermart.schema import RAW_COLUMNS, REVENUE_SUM_TYPE, UNITS_SUM_TYPE


def stg_orders(raw: DataFrame, *keep: str) -> DataFrame:
    """Type each raw row: ids, date, total and parsed items; the name trimmed.

    One row per raw row, repeats kept. Phone, email and any further columns
    named in ``keep`` pass through unchanged.
    """
    parsed = with_parsed_items(raw, "order_items", "_items")
    return parsed.select(
        to_id("customer_id").alias("customer_id"),
        blank_to_null("customer_name").alias("customer_name"),
        F.col("customer_phone"),
        F.col("customer_email"),
        to_id("order_id").alias("order_id"),
        strict_date("order_date").alias("order_date"),
        to_money("order_total").alias("order_total"),
        F.col("_items").alias("order_items"), *keep,
    )


def order_elements(stg: DataFrame, *keep: str) -> DataFrame:
    """One row per element of each order's items array, with its zero-based
    position as ``line_number`` and the element as ``item``.

    NULL items, non-arrays and empty arrays give no rows.
    """
    return stg.select(*keep, F.posexplode(items_array("order_items")).alias("line_number", "item"))


def stg_order_items(stg: DataFrame, *keep: str) -> DataFrame:
    """Flatten the item arrays into typed order lines keyed by order and position."""
    lines = order_elements(stg, "order_id", "customer_id", "order_date", *keep)
    quantity = to_quantity(field_text("item", "quantity"))
    unit_price = to_money(field_text("item", "price"))
    return lines.select(
        F.col("order_id"),
        F.col("line_number"),
        F.concat(F.col("order_id").cast("string"), F.lit(":"),
                 F.col("line_number").cast("string")).alias("order_item_id"),
        F.col("customer_id"),
        F.col("order_date"),
        blank_to_null(field_text("item", "product_id")).alias("product_id"),
        blank_to_null(field_text("item", "product_name")).alias("product_name"),
        quantity.alias("quantity"),
        unit_price.alias("unit_price"),
        line_revenue(quantity, unit_price).alias("line_revenue"), *keep,
    )


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], payload: list[str],
                   count_as: str | None = None) -> DataFrame:
    """Keep, per key, the values of the greatest row by the ordering columns.

    NULL keys form one group and NULL ordering values rank below every value.
    Rows tied on the whole ordering resolve deterministically by the payload.
    With ``count_as``, the group's row count is added under that name.
    """
    best = F.max(F.struct(*[F.col(c) for c in order + payload])).alias("_best")
    aggs = [best] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col("_best")[c].alias(c) for c in order + payload]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def latest_order_per_customer(stg: DataFrame) -> DataFrame:
    """Per customer, the latest order by date then order number, and the row count."""
    latest = latest_per_key(stg, ["customer_id"], ["order_date", "order_id"], [], count_as="orders")
    return latest.select("customer_id", "order_id", "order_date", "orders")


def stg_customers(stg: DataFrame) -> DataFrame:
    """Name and cleaned contacts from each customer's latest order (Type 1).

    Cleaning never falls back to an older row: a bad value on the latest row
    gives NULL.
    """
    latest = latest_per_key(stg, ["customer_id"], ["order_date", "order_id"],
                            ["customer_name", "customer_phone", "customer_email"])
    return latest.select(
        "customer_id", "customer_name",
        clean_phone("customer_phone").alias("customer_phone"),
        clean_email("customer_email").alias("customer_email"),
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    """Type 1 customer dimension: the staged customers as they are."""
    return customers.select("customer_id", "customer_name", "customer_phone", "customer_email")


def latest_line_per_product(items: DataFrame) -> DataFrame:
    """Per product code, the line that names it: latest date, order, position."""
    latest = latest_per_key(items, ["product_id"], ["order_date", "order_id", "line_number"], [],
                            count_as="lines")
    return latest.select("product_id", "order_id", "order_date", "line_number", "lines")


def dim_product(items: DataFrame) -> DataFrame:
    """Product dimension: the name on each code's latest line."""
    latest = latest_per_key(items, ["product_id"], ["order_date", "order_id", "line_number"],
                            ["product_name"])
    return latest.select("product_id", "product_name")


def product_name_history(items: DataFrame) -> DataFrame:
    """Every name each product code was sold under, with its first and last
    order date and its line count, to audit which name the dimension keeps.

    NULL codes and NULL names form groups of their own; ``is_current`` marks
    the name the product dimension takes.
    """
    names = (items.groupBy("product_id", "product_name")
             .agg(F.min("order_date").alias("first_order_date"),
                  F.max("order_date").alias("last_order_date"),
                  F.count(F.lit(1)).alias("lines")))
    current = dim_product(items).select("product_id", F.col("product_name").alias("_current"),
                                        F.lit(True).alias("_known"))
    joined = names.join(current, names["product_id"].eqNullSafe(current["product_id"]), "left") \
        .drop(current["product_id"])
    return joined.select(
        "product_id", "product_name", "first_order_date", "last_order_date", "lines",
        F.coalesce(F.col("product_name").eqNullSafe(F.col("_current")) & F.col("_known"), F.lit(False))
        .alias("is_current"))


def fct_orders(stg: DataFrame) -> DataFrame:
    """Order header fact, one row per staged row (not deduplicated)."""
    return stg.select("order_id", "customer_id", "order_date", "order_total")


FCT_ORDER_ITEMS_COLUMNS = ("order_item_id", "order_id", "line_number", "customer_id", "order_date",
                           "product_id", "quantity", "unit_price", "line_revenue")


def fct_order_items(items: DataFrame) -> DataFrame:
    """Order line fact without the product name; repeated products stay apart."""
    return items.select(*FCT_ORDER_ITEMS_COLUMNS)


def weekly_product_measures(lines: DataFrame, *more: Column, keep_null_products: bool = False,
                            by: tuple[str, ...] = ()) -> DataFrame:
    """Units, distinct orders and revenue per Monday-start week and product
    (and any further columns ``by``), and any further aggregates given.

    Spark plans the single distinct count as a two-level aggregate keyed first
    by (week, product, order): both levels combine map-side, so a hot product
    never reaches one reducer whole.
    """
    if not keep_null_products:
        lines = lines.where(F.col("product_id").isNotNull())
    return (lines.withColumn("week_start", week_start("order_date"))
            .groupBy(*by, "week_start", "product_id")
            .agg(F.sum("quantity").cast(UNITS_SUM_TYPE).alias("units_sold"),
                 F.countDistinct("order_id").alias("order_count"),
                 F.sum("line_revenue").cast(REVENUE_SUM_TYPE).alias("revenue"), *more))


def weekly_top_sellers(items: DataFrame) -> DataFrame:
    """The weekly top-seller table in one pass over the staged lines.

    Each weekly row carries its product's latest line of that week; the latest
    of them over all weeks names the product. So names need neither a second
    scan nor a join, and the windows see only weekly rows.
    """
    line = F.max(F.struct("order_date", "order_id", "line_number", "product_name")).alias("_line")
    latest = F.max("_line").over(Window.partitionBy("product_id"))
    return weekly_product_measures(items, line).select(
        "week_start", "product_id", latest["product_name"].alias("product_name"), "units_sold",
        "order_count", "revenue", top_seller_flag("revenue", "week_start").alias("is_top_seller"))


def agg_weekly_product(fct_items: DataFrame, products: DataFrame) -> DataFrame:
    """The weekly top-seller table from the written fact and dimension.

    Aggregates the lines before joining the dimension, then flags in each week
    every product whose revenue equals the week's highest. The join leaves
    Spark free to broadcast the dimension when its measured size is small and
    to shuffle otherwise.
    """
    weekly = weekly_product_measures(fct_items).join(products, "product_id", "inner")
    return weekly.select(
        "week_start", "product_id", "product_name", "units_sold", "order_count", "revenue",
        top_seller_flag("revenue", "week_start").alias("is_top_seller"),
    )


# Reference SQL (DuckDB, over ``order_rows``) for the order-date to week map.
ORDER_WEEKS_SQL = """
WITH d AS (
  SELECT CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS order_date
  FROM order_rows)
SELECT order_date, (order_date - CAST(isodow(order_date) - 1 AS INTEGER))::DATE AS week_start,
       count(*) AS orders
FROM d
WHERE order_date IS NOT NULL
GROUP BY order_date
"""


def order_weeks(stg: DataFrame) -> DataFrame:
    """Each distinct order date with its Monday week start and its row count."""
    return (stg.where(F.col("order_date").isNotNull())
            .groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"))
            .select("order_date", week_start("order_date").alias("week_start"), "orders"))


def weekly_order_count_leaders(weekly: DataFrame) -> DataFrame:
    """Flag in each week every product whose distinct order count is highest."""
    return weekly.select("week_start", "product_id", "order_count", "revenue",
                         top_seller_flag("order_count", "week_start").alias("is_leader"))


def tied_top_seller_weeks(weekly: DataFrame) -> DataFrame:
    """Weeks where two or more products share the highest revenue."""
    return (weekly.where(F.col("is_top_seller") == 1)
            .groupBy("week_start")
            .agg(F.count(F.lit(1)).alias("leaders"),
                 F.max("revenue").alias("revenue"),
                 F.sort_array(F.collect_list("product_id")).alias("product_ids"))
            .where(F.col("leaders") >= 2))


def weekly_revenue_totals(fct_items: DataFrame) -> DataFrame:
    """Per-week totals across products; distinct orders counted once per week."""
    lines = fct_items.where(F.col("product_id").isNotNull())
    return (lines.select(week_start("order_date").alias("week_start"), "product_id", "order_id",
                         "quantity", "line_revenue")
            .groupBy("week_start")
            .agg(F.countDistinct("product_id").alias("products"),
                 F.sum("quantity").cast("decimal(38,0)").alias("units_sold"),
                 F.sum("line_revenue").cast("decimal(38,2)").alias("revenue"),
                 F.countDistinct("order_id").alias("order_count")))


def weekly_order_count_approx(fct_items: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Weekly product rows with an estimated distinct-order count.

    Uses Apache DataSketches HLL sketches: a small group is kept as an exact
    list of hashed ids, a large one as 2^lg_config_k registers (relative
    standard error 1.04/sqrt(2^k), 0.8% at k=14, so a 5% bound sits six
    standard errors out). Sketches merge map-side in bounded memory and never
    hold the order ids themselves.
    """
    lines = fct_items.where(F.col("product_id").isNotNull())
    return (lines.select(week_start("order_date").alias("week_start"), "product_id",
                         F.col("order_id").cast("string").alias("order_id"), "line_revenue")
            .groupBy("week_start", "product_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_config_k)).cast("double")
                 .alias("order_count_estimate"),
                 F.sum("line_revenue").cast(REVENUE_SUM_TYPE).alias("revenue")))


@dataclass(frozen=True)
class Models:
    """The raw snapshot and every model derived from it."""

    raw: DataFrame
    stg_orders: DataFrame
    stg_customers: DataFrame
    stg_order_items: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    fct_orders: DataFrame
    fct_order_items: DataFrame
    agg_weekly_product: DataFrame


def build_models(raw: DataFrame, orders: DataFrame | None = None,
                 items: DataFrame | None = None) -> Models:
    """Compose every model lazily from one raw snapshot.

    ``orders`` and ``items`` may pass in already materialised ``stg_orders``
    and ``stg_order_items`` of the same snapshot, so that jobs reading several
    models parse the item JSON once.
    """
    raw = raw.select(*RAW_COLUMNS)
    orders = stg_orders(raw) if orders is None else orders
    items = stg_order_items(orders) if items is None else items
    customers = stg_customers(orders)
    products = dim_product(items)
    fact_items = fct_order_items(items)
    return Models(
        raw=raw, stg_orders=orders, stg_customers=customers, stg_order_items=items,
        dim_customer=dim_customer(customers), dim_product=products,
        fct_orders=fct_orders(orders), fct_order_items=fact_items,
        agg_weekly_product=weekly_top_sellers(items),
    )
