"""People and firms registered under several customer numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import clean_email, clean_phone


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node
    that a chain of links reaches.

    Each round hangs the larger neighbours of every node, then the node itself
    and its smaller neighbours, under the smallest of them (large star and small
    star). Chains shrink by half or more each round, whatever their length. A
    node with very many links only ever meets one row of its own in a join.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    seen = None
    while True:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = around.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        large = around.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        links = (large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct().checkpoint())
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state


def customer_identities(orders: DataFrame) -> DataFrame:
    """Each customer number with the smallest number of the same identity and the
    identity's size.

    Customers are one identity when any of their orders share a cleaned phone or
    email, directly or through others. Every contact links its customers to the
    smallest of them, so a phone shared by a million customers gives a million
    links, not all their pairs.
    """
    named = orders.where(F.col("customer_id").isNotNull())
    contacts = (named.select("customer_id", F.explode(F.array(
        F.struct(F.lit("phone").alias("kind"), clean_phone("customer_phone").alias("value")),
        F.struct(F.lit("email").alias("kind"), clean_email("customer_email").alias("value")))).alias("contact"))
        .where("contact.value is not null").distinct().checkpoint())
    first = contacts.groupBy("contact").agg(F.min("customer_id").alias("b"))
    roots = connected_components(contacts.join(first, "contact").select(F.col("customer_id").alias("a"), "b"))
    placed = (named.select("customer_id").distinct().join(roots.withColumnRenamed("node", "customer_id"), "customer_id", "left")
              .select("customer_id", F.coalesce("root", "customer_id").alias("identity_id")))
    sizes = placed.groupBy("identity_id").agg(F.count(F.lit(1)).alias("customers"))
    return placed.join(sizes, "identity_id").select("customer_id", "identity_id", "customers")
