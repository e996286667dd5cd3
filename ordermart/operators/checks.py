"""Data-quality checks and reconciliations.

Each check returns the offending rows (an empty result means pass). The
declared column checks of one relation are folded into a single aggregate
pass, and ``quality_report`` condenses all 65 checks of a build into one table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import (
    is_digits, is_money_text, is_whole_text, items_array, items_fields, json_kind, line_revenue,
    plain_text, strict_date, to_money, to_quantity,
)
from ordermart.operators.models import Models, weekly_product_measures

# Declared not-null checks: relation -> checked columns (43 in all).
NOT_NULL = (
    ("order_rows", ("order_id",)),
    ("stg_orders", ("customer_id", "customer_name", "order_id", "order_date", "order_total",
                    "order_items")),
    ("stg_customers", ("customer_id", "customer_name")),
    ("stg_order_items", ("order_id", "line_number", "order_item_id", "customer_id", "order_date",
                         "product_id", "product_name", "quantity", "unit_price", "line_revenue")),
    ("dim_customer", ("customer_id", "customer_name")),
    ("dim_product", ("product_id", "product_name")),
    ("fct_orders", ("order_id", "customer_id", "order_date", "order_total")),
    ("fct_order_items", ("order_item_id", "order_id", "line_number", "customer_id", "order_date",
                         "product_id", "quantity", "unit_price", "line_revenue")),
    ("agg_weekly_product", ("week_start", "product_id", "product_name", "units_sold",
                            "order_count", "revenue", "is_top_seller")),
)

# Declared uniqueness checks: (relation, key column).
UNIQUE = (
    ("order_rows", "order_id"), ("stg_orders", "order_id"), ("stg_customers", "customer_id"),
    ("stg_order_items", "order_item_id"), ("dim_customer", "customer_id"),
    ("dim_product", "product_id"), ("fct_orders", "order_id"),
    ("fct_order_items", "order_item_id"),
)

# Declared relationships: (child relation, column, parent relation, column).
RELATIONSHIPS = (
    ("fct_orders", "customer_id", "dim_customer", "customer_id"),
    ("fct_order_items", "order_id", "fct_orders", "order_id"),
    ("fct_order_items", "customer_id", "dim_customer", "customer_id"),
    ("fct_order_items", "product_id", "dim_product", "product_id"),
    ("agg_weekly_product", "product_id", "dim_product", "product_id"),
)

MONEY_TOLERANCE = "0.01"

# Reference SQL (DuckDB, over ``order_rows``) for the raw contract check.
RAW_CONTRACT_VIOLATIONS_SQL = """
SELECT *
FROM order_rows
WHERE NOT coalesce(regexp_full_match(customer_id, '[0-9]+'), false)
   OR NOT coalesce(regexp_full_match(order_id, '[0-9]+'), false)
   OR coalesce(trim(customer_name, ' '), '') = ''
   OR NOT coalesce(regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
   OR try_strptime(order_date, '%Y-%m-%d') IS NULL
   OR NOT coalesce(regexp_full_match(order_total, '[0-9]+([.][0-9]{1,2})?'), false)
   OR try_cast(order_total AS DECIMAL(18, 2)) IS NULL
"""


def relation(m: Models, name: str) -> DataFrame:
    return m.raw if name == "order_rows" else getattr(m, name)


# Relations that select columns of another one, row for row.
SELECTIONS = {"fct_orders": "stg_orders", "dim_customer": "stg_customers", "fct_order_items": "stg_order_items"}


def not_null_violations(m: Models, selections: dict[str, str] | None = None) -> DataFrame:
    """NULL counts for the 43 declared not-null columns, one pass per relation.

    Relations not yet written may pass ``SELECTIONS``: those are counted in the
    pass over the relation that they select from.
    """
    passes: dict[str, list[tuple[str, str]]] = {}
    for rel, cols in NOT_NULL:
        passes.setdefault((selections or {}).get(rel, rel), []).extend((rel, c) for c in cols)
    parts = []
    for source, declared in passes.items():
        counts = relation(m, source).agg(*[
            F.count_if(F.col(c).isNull()).alias(c) for c in dict.fromkeys(c for _, c in declared)])
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(rel).alias("relation"), F.lit(c).alias("column_name"),
                     F.col(c).alias("null_rows")) for rel, c in declared])).alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, parts)


def _as_text(c: Column) -> Column:
    return c.cast("string")


def duplicate_keys(m: Models) -> DataFrame:
    """Non-NULL key values occurring in more than one row, for the 8 keys.

    Keys are grouped together with their hash. Numbered keys shrink to a fraction
    when shuffled, and Spark sizes its tasks by shuffled bytes; a hash does not
    shrink, so a task gets no more keys than its memory should hold.
    """
    parts = [
        relation(m, rel).where(F.col(col).isNotNull()).select(_as_text(F.col(col)).alias("key_value"))
        .groupBy(F.xxhash64("key_value"), "key_value").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit(rel).alias("relation"), F.lit(col).alias("column_name"), "key_value", "n")
        for rel, col in UNIQUE
    ]
    return reduce(DataFrame.unionByName, parts)


def orphan_keys(m: Models) -> DataFrame:
    """Non-NULL foreign key values with no parent row, for the 5 relationships."""
    parts = []
    for child, col, parent, pcol in RELATIONSHIPS:
        keys = (relation(m, child).where(F.col(col).isNotNull())
                .groupBy(F.col(col).alias("k")).agg(F.count(F.lit(1)).alias("n")))
        # Distinct parents combine map-side, so a parent key repeated on many
        # rows reaches the anti-join once.
        parents = (relation(m, parent).select(F.col(pcol).alias("k")).where(F.col("k").isNotNull())
                   .distinct())
        parts.append(keys.join(parents, "k", "left_anti").select(
            F.lit(f"{child}.{col}").alias("relationship"), _as_text(F.col("k")).alias("key_value"),
            "n"))
    return reduce(DataFrame.unionByName, parts)


def flag_values_outside(weekly: DataFrame, accepted: tuple = (0, 1)) -> DataFrame:
    """Non-NULL top-seller flag values other than the accepted ones."""
    flag = F.col("is_top_seller")
    return (weekly.where(flag.isNotNull() & ~flag.isin(*accepted))
            .groupBy(flag.alias("value")).agg(F.count(F.lit(1)).alias("n")))


def breaks_raw_contract() -> Column:
    """Whether a raw row has non-digit ids, a blank name, an unreadable date, or
    a total that is not unsigned money fitting decimal(18,2)."""
    return (~is_digits("customer_id") | ~is_digits("order_id")
            | (F.coalesce(F.trim("customer_name"), F.lit("")) == "")
            | strict_date("order_date").isNull()
            | ~is_money_text("order_total") | to_money("order_total").isNull())


def raw_contract_violations(raw: DataFrame) -> DataFrame:
    """Raw rows that break the raw contract."""
    return raw.where(breaks_raw_contract())


def items_not_arrays(stg: DataFrame) -> DataFrame:
    """Staged rows whose items are missing, unparsable, not an array or empty."""
    n = F.coalesce(F.array_size(items_array("order_items")), F.lit(0))
    return stg.where(n == 0).select("order_id")


def judged_items(items: Column | str) -> Column:
    """Each element of the parsed items as a struct of ``good``, whether it keeps the
    item contract, and ``revenue``, its quantity times price.

    A good element is an object with a product code and name, a whole positive
    quantity and an unsigned price. Array functions evaluate an expression anew
    wherever it stands, so each step reads only what the step before worked out.
    """
    def text(value: Column) -> Column:
        return F.try_variant_get(value, "$", "string")

    def good_text(value: Column) -> Column:
        return (F.coalesce(json_kind(value) == "STRING", F.lit(False))
                & (F.coalesce(F.trim(text(value)), F.lit("")) != ""))

    read = F.transform(items_fields(items), lambda e: F.struct(
        (good_text(e["product_id"]) & good_text(e["product_name"])).alias("named"), e["quantity"].alias("quantity"),
        text(e["quantity"]).alias("quantity_text"), e["price"].alias("price"), text(e["price"]).alias("price_text")))
    texts = F.transform(read, lambda e: F.struct(
        e["named"].alias("named"), plain_text(e["quantity_text"], e["quantity"]).alias("quantity"),
        plain_text(e["price_text"], e["price"]).alias("price")))
    typed = F.transform(texts, lambda e: F.struct(
        (e["named"] & is_whole_text(e["quantity"]) & is_money_text(e["price"])).alias("well_formed"),
        to_quantity(e["quantity"]).alias("quantity"), to_money(e["price"]).alias("price")))
    return F.transform(typed, lambda e: F.struct(
        (e["well_formed"] & F.coalesce(e["quantity"] > 0, F.lit(False)) & e["price"].isNotNull()).alias("good"),
        line_revenue(e["quantity"], e["price"]).alias("revenue")))


def item_contract_violations(stg: DataFrame) -> DataFrame:
    """Array elements that break the item contract, as (order_id, line_number)."""
    elements = stg.select("order_id", F.posexplode(judged_items("order_items")).alias("line_number", "item"))
    return elements.where(~F.col("item.good")).select("order_id", "line_number")


def order_item_grain_violations(fct_items: DataFrame) -> DataFrame:
    """(order_id, line_number) pairs on more than one line, NULL ids included."""
    return (fct_items.groupBy("order_id", "line_number").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def weekly_grain_violations(weekly: DataFrame) -> DataFrame:
    """(week_start, product_id) pairs on more than one weekly row."""
    return (weekly.groupBy("week_start", "product_id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def order_total_mismatches(fct_orders: DataFrame, fct_items: DataFrame,
                           tolerance: str = MONEY_TOLERANCE) -> DataFrame:
    """Orders whose header total differs from their line sum by more than the
    tolerance, or that have no lines or no total on either side.

    Lines are summed per order first, so the join is one-to-one per order id
    and never multiplies header rows by lines.
    """
    sums = (fct_items.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.sum("line_revenue").alias("item_total"), F.lit(True).alias("_has_lines")))
    # Headers without an order id can match no line; they bypass the join, so
    # however many there are they never gather in one join partition.
    keyed = fct_orders.where(F.col("order_id").isNotNull()).join(sums, "order_id", "left")
    limit = F.lit(tolerance).cast("decimal(3,2)")
    bad = (F.col("_has_lines").isNull() | F.col("item_total").isNull()
           | F.col("order_total").isNull()
           | (F.abs(F.col("order_total") - F.col("item_total")) > limit))
    unkeyed = fct_orders.where(F.col("order_id").isNull()).select(
        "order_id", "order_total", F.lit(None).cast(sums.schema["item_total"].dataType).alias("item_total"))
    return keyed.where(bad).select("order_id", "order_total", "item_total").unionByName(unkeyed)


def source_count_mismatches(raw: DataFrame, stg: DataFrame, fct_orders: DataFrame,
                            fct_items: DataFrame) -> DataFrame:
    """Entities whose counts disagree between raw, staged and fact tables."""
    staged = stg.agg(F.count(F.lit(1)).alias("staged_orders"),
                     F.coalesce(F.sum(F.coalesce(F.array_size(items_array("order_items")),
                                                 F.lit(0))), F.lit(0)).alias("elements"))
    facts = fct_orders.agg(F.count(F.lit(1)).alias("fact_orders"))
    lines = fct_items.agg(F.count(F.lit(1)).alias("fact_lines"))
    source = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    one = staged.crossJoin(facts).crossJoin(lines).crossJoin(source)
    entities = F.array(
        F.when(F.col("staged_orders") != F.col("fact_orders"), F.lit("orders")),
        F.when(F.col("elements") != F.col("fact_lines"), F.lit("items")),
        F.when(F.col("raw_rows") == 0, F.lit("source_empty")),
    )
    return one.select(F.explode(entities).alias("entity")).where(F.col("entity").isNotNull())


def weekly_results_mismatches(fct_items: DataFrame, weekly: DataFrame) -> DataFrame:
    """Recompute the weekly table independently and report differences.

    The leader is found by dense rank (highest revenue first, NULL last)
    instead of comparing to the maximum. Rows pair on plain equality of week
    and product, so NULL keys never pair.
    """
    expected = weekly_product_measures(fct_items, keep_null_products=True)
    rank = F.dense_rank().over(Window.partitionBy("week_start")
                               .orderBy(F.col("revenue").desc_nulls_last()))
    e = expected.select(*[F.col(c).alias("e_" + c) for c in expected.columns],
                        rank.alias("e_rank"), F.lit(True).alias("e_here"))
    a = weekly.select(*[F.col(c).alias("a_" + c) for c in
                        ("week_start", "product_id", "units_sold", "order_count", "revenue",
                         "is_top_seller")], F.lit(True).alias("a_here"))
    j = e.join(a, (F.col("e_week_start") == F.col("a_week_start"))
               & (F.col("e_product_id") == F.col("a_product_id")), "full")

    def differs(c: str) -> Column:
        return ~F.col("e_" + c).eqNullSafe(F.col("a_" + c))

    expected_flag = F.when(F.col("e_rank") == 1, F.lit(1)).otherwise(F.lit(0))
    bad = (F.col("e_here").isNull() | F.col("a_here").isNull() | differs("units_sold")
           | differs("order_count") | differs("revenue")
           | ~expected_flag.eqNullSafe(F.col("a_is_top_seller")))
    return j.where(bad).select(
        F.when(F.col("e_here"), F.col("e_week_start")).otherwise(F.col("a_week_start"))
        .alias("week_start"),
        F.when(F.col("e_here"), F.col("e_product_id")).otherwise(F.col("a_product_id"))
        .alias("product_id"))


def revenue_reconciliation(m: Models) -> DataFrame:
    """One row: line revenue against weekly revenue, unmatched line revenue
    and header totals."""
    lines = m.fct_order_items.agg(
        F.sum("line_revenue").cast("decimal(38,2)").alias("line_revenue"),
        F.sum(F.when(F.col("product_id").isNull(), F.col("line_revenue")))
        .cast("decimal(38,2)").alias("unmatched_revenue"))
    weekly = m.agg_weekly_product.agg(F.sum("revenue").cast("decimal(38,2)").alias("weekly_revenue"))
    headers = m.fct_orders.agg(F.sum("order_total").cast("decimal(38,2)").alias("header_total"))
    return (lines.crossJoin(weekly).crossJoin(headers)
            .select("line_revenue", "weekly_revenue", "unmatched_revenue", "header_total"))


# Row-returning checks summarised in the quality report: (name, relation, check).
ROW_CHECKS = (
    ("raw_contract", "order_rows", lambda m: raw_contract_violations(m.raw)),
    ("order_items_are_arrays", "stg_orders", lambda m: items_not_arrays(m.stg_orders)),
    ("item_contract", "stg_orders", lambda m: item_contract_violations(m.stg_orders)),
    ("order_item_grain", "fct_order_items", lambda m: order_item_grain_violations(m.fct_order_items)),
    ("weekly_grain", "agg_weekly_product", lambda m: weekly_grain_violations(m.agg_weekly_product)),
    ("order_totals_reconcile", "fct_orders",
     lambda m: order_total_mismatches(m.fct_orders, m.fct_order_items)),
    ("source_counts_reconcile", "fct_orders",
     lambda m: source_count_mismatches(m.raw, m.stg_orders, m.fct_orders, m.fct_order_items)),
    ("weekly_results_reconcile", "agg_weekly_product",
     lambda m: weekly_results_mismatches(m.fct_order_items, m.agg_weekly_product)),
)


def quality_report(m: Models) -> DataFrame:
    """All 65 checks of a build: check_name, relation, failures, status.

    Pass models read back from the written tables so the checks see what was
    actually stored.
    """
    def named(df: DataFrame, name: Column, rel: Column, failures: Column) -> DataFrame:
        return df.select(name.alias("check_name"), rel.alias("relation"),
                         failures.cast("bigint").alias("failures"))

    parts = [named(not_null_violations(m),
                   F.concat(F.lit("not_null:"), F.col("relation"), F.lit("."), F.col("column_name")),
                   F.col("relation"), F.col("null_rows"))]
    dups = duplicate_keys(m).groupBy("relation", "column_name").agg(F.count(F.lit(1)).alias("f"))
    unique = m.raw.sparkSession.createDataFrame(list(UNIQUE), "relation string, column_name string")
    parts.append(named(unique.join(dups, ["relation", "column_name"], "left"),
                       F.concat(F.lit("unique:"), F.col("relation"), F.lit("."), F.col("column_name")),
                       F.col("relation"), F.coalesce(F.col("f"), F.lit(0))))
    orphans = orphan_keys(m).groupBy("relationship").agg(F.count(F.lit(1)).alias("f"))
    rels = m.raw.sparkSession.createDataFrame(
        [(f"{c}.{col}", c) for c, col, _, _ in RELATIONSHIPS], "relationship string, relation string")
    parts.append(named(rels.join(orphans, "relationship", "left"),
                       F.concat(F.lit("relationships:"), F.col("relationship")), F.col("relation"),
                       F.coalesce(F.col("f"), F.lit(0))))
    parts.append(named(flag_values_outside(m.agg_weekly_product).agg(F.count(F.lit(1)).alias("f")),
                       F.lit("accepted_values:agg_weekly_product.is_top_seller"),
                       F.lit("agg_weekly_product"), F.col("f")))
    for name, rel, check in ROW_CHECKS:
        parts.append(named(check(m).agg(F.count(F.lit(1)).alias("f")), F.lit(name), F.lit(rel),
                           F.col("f")))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass"))
                             .otherwise(F.lit("fail")))


__all__ = [
    "NOT_NULL", "UNIQUE", "RELATIONSHIPS", "not_null_violations", "duplicate_keys", "orphan_keys",
    "flag_values_outside", "raw_contract_violations", "items_not_arrays",
    "item_contract_violations", "order_item_grain_violations", "weekly_grain_violations",
    "order_total_mismatches", "source_count_mismatches", "weekly_results_mismatches",
    "revenue_reconciliation", "quality_report",
]
