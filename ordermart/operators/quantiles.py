"""Typical and large order values from small weekly summaries.

Each week's order totals become one KLL sketch of bounded size. Sketches merge,
so a quarter or a year is answered from its weeks' summaries, without reading
an order again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import week_start

PERIODS = (1, 4, 13, 52)  # weeks, ending with the week shown
SHARES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
SKETCH_SIZE = 1000  # keeps the error of a rank near 0.3 %, far inside 1 %


def summarise_weeks(orders: DataFrame) -> DataFrame:
    """week_start, orders and summary (a sketch of the order totals in cents).

    Summaries of further orders can be stored beside earlier ones: several rows
    of one week add up.
    """
    cents = (F.col("order_total") * 100).cast("bigint")
    return (orders.where(F.col("order_date").isNotNull() & F.col("order_total").isNotNull())
            .groupBy(week_start("order_date").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("orders"), F.kll_sketch_agg_bigint(cents, SKETCH_SIZE).alias("summary")))


def period_quantiles(summaries: DataFrame) -> DataFrame:
    """Order count and quantiles of the 1, 4, 13 and 52 weeks that end with each week."""
    weeks = summaries.select("week_start").distinct()
    # A week counts in its own period and in those that end up to 51 weeks later.
    spread = summaries.select(
        "orders", "summary", F.explode(F.array(*map(F.lit, PERIODS))).alias("weeks"), F.col("week_start").alias("_week")).select(
        "orders", "summary", "weeks", F.explode(F.sequence(F.lit(0), F.col("weeks") - 1)).alias("_later"), "_week").select(
        F.date_add("_week", F.col("_later") * 7).alias("week_start"), "weeks", "orders", "summary")
    merged = (spread.join(weeks, "week_start").groupBy("week_start", "weeks")
              .agg(F.sum("orders").alias("orders"), F.kll_merge_agg_bigint("summary").alias("summary")))
    return merged.select("week_start", "weeks", "orders", *[
        (F.kll_sketch_get_quantile_bigint("summary", F.lit(share)).cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias(name)
        for name, share in SHARES.items()])
