"""How customers buy: products bought together, returning customers, price moves, coming sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import week_start

BASKET_BLOCK = 64  # products of one order that are paired in one group, about


def products_bought_together(lines: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Every pair of product codes that at least one order holds together, with
    how much more often they meet than chance (lift).

    A long order is cut into blocks of about ``block`` products, and every two
    blocks are paired in a group of their own. So an order of thousands of
    products is spread over tasks, and no group holds more than two blocks.
    """
    held = (lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
            .select("order_id", "product_id").distinct().checkpoint())
    sizes = held.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")
    dealt = held.join(sizes, "order_id").select(
        "order_id", F.struct(own.alias("block"), "product_id").alias("item"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    groups = (dealt.groupBy("order_id", F.least("item.block", "other").alias("i"), F.greatest("item.block", "other").alias("j"))
              .agg(F.collect_list("item").alias("items")))
    a, b = F.col("a.product_id"), F.col("b.product_id")
    across = (F.col("a.block") == F.col("i")) & (F.col("b.block") == F.col("j"))
    pairs = (groups.select("i", "j", "items", F.explode("items").alias("a"))
             .select("i", "j", "a", F.explode("items").alias("b"))
             .where(F.when(F.col("i") == F.col("j"), a < b).otherwise(across))
             .groupBy(F.least(a, b).alias("product_a"), F.greatest(a, b).alias("product_b"))
             .agg(F.count(F.lit(1)).alias("orders_both")))
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    everything = sizes.agg(F.count(F.lit(1)).alias("all_orders"))
    return (pairs.join(orders.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
            .join(orders.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
            .crossJoin(everything)  # one row
            .select("product_a", "product_b", "orders_both", "orders_a", "orders_b",
                    (F.col("orders_both").cast("double") * F.col("all_orders")
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def customer_retention(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Customers grouped by the week of their first order, and how many of each
    group order again in later weeks and what they spend.

    Orders and lines are first reduced to one row per customer and week, so a
    customer with very many orders is a short list of weeks from then on.
    """
    def weeks(rows: DataFrame, revenue) -> DataFrame:
        return (rows.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
                .select("customer_id", week_start("order_date").alias("week"), revenue.cast("decimal(38,2)").alias("revenue")))

    active = (weeks(orders, F.lit(None)).unionByName(weeks(lines, F.col("line_revenue")))
              .groupBy("customer_id", "week").agg(F.sum("revenue").alias("revenue")))
    first = F.min("week").over(Window.partitionBy("customer_id"))
    cohorts = (active.withColumn("cohort_week", first)
               .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number"))
               .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")))
    # Every customer is active in the week of the first order.
    size = F.max(F.when(F.col("week_number") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_week"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_week", "week_number", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue")


def price_changes(lines: DataFrame) -> DataFrame:
    """Every order line whose price differs from the product's line before it.

    Lines are compared within each product and day; only a day's first line
    looks back, to the last line of the product's previous day. So a product
    on a third of all lines is spread over its days, and only one row per day
    is ordered by product alone. The distinct lines are stored once, since
    three steps read them: no step makes the lines again, and no task groups
    lines and compares them at the same time.
    """
    place = ["product_id", "order_date", "order_id", "line_number"]
    complete = lines.dropna(subset=[*place, "unit_price"]).select(*place, "unit_price")
    once = complete.repartition("product_id", "order_date").groupBy(*place).agg(F.max("unit_price").alias("unit_price")).checkpoint()
    within = Window.partitionBy("product_id", "order_date").orderBy("order_id", "line_number")
    compared = once.select("*", F.lag("unit_price").over(within).alias("previous_price"))
    days = once.groupBy("product_id", "order_date").agg(F.max(F.struct("order_id", "line_number", "unit_price")).alias("last"))
    by_day = Window.partitionBy("product_id").orderBy("order_date")
    before = days.select("product_id", "order_date", F.lag("order_date").over(by_day).alias("previous_date"),
                         F.lag("last.unit_price").over(by_day).alias("last_price"))
    firsts = (compared.where(F.col("previous_price").isNull()).drop("previous_price").join(before, ["product_id", "order_date"])
              .withColumnRenamed("last_price", "previous_price"))
    rest = compared.where(F.col("previous_price").isNotNull()).withColumn("previous_date", F.col("order_date"))
    ratio = F.col("unit_price").cast("double") / F.nullif(F.col("previous_price").cast("double"), F.lit(0.0))
    return (firsts.unionByName(rest).where(F.col("unit_price") != F.col("previous_price"))
            .select(*place, "previous_date", "previous_price", "unit_price", (ratio - 1).alias("change")))


def sales_forecast(weekly: DataFrame, history: int = 26, ahead: int = 4) -> DataFrame:
    """Units of each product expected in each of the next ``ahead`` weeks.

    The forecast is the product's median week of the last ``history`` ones,
    weeks without sales counting as 0. The median keeps the sum of absolute
    misses small, and single bulk orders do not move it. Products without a
    sale in the last 52 weeks have none.
    """
    dated = weekly.where(F.col("week_start").isNotNull())
    age = F.datediff("_last", "week_start") / 7
    sold = F.greatest(F.coalesce(F.col("units_sold").cast("double"), F.lit(0.0)), F.lit(0.0))
    recent = (dated.crossJoin(dated.agg(F.max("week_start").alias("_last")))  # one row
              .where(age < 52).groupBy("product_id", "_last").agg(F.collect_list(F.when(age < history, sold)).alias("_sold")))
    units = F.array_sort(F.concat("_sold", F.array_repeat(F.lit(0.0), F.lit(history) - F.size("_sold"))))
    middle = (F.get(units, (history - 1) // 2) + F.get(units, history // 2)) / 2
    return recent.select("product_id", middle.alias("units_forecast"), "_last", F.explode(F.sequence(F.lit(1), F.lit(ahead))).alias("_week")) \
        .select("product_id", F.date_add("_last", F.col("_week") * 7).alias("week_start"), "units_forecast")
