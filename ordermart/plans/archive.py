"""A lasting archive of every order ever delivered, and of customers' past details.

Snapshots hold recent orders only. Each merge takes the files that were not
merged before, decides the newest version of every order, and writes archive,
customer history and list of merged files to a new folder. One small pointer
file then makes that folder current, so readers see the archive before the
merge or after it. Versions are chosen by delivery, not by arrival, so merging
in several runs, or an old file late, gives the same archive as one merge.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions import clean_email, clean_phone, to_id
from ordermart.operators.models import stg_orders
from ordermart.schema import RAW_COLUMNS
from ordermart.session import Files
from ordermart.sources.snapshots import accepted_records

FIELDS = tuple(c for c in RAW_COLUMNS if c != "order_id")
DELIVERY = "struct<delivered_at:timestamp,file_name:string>"
STATE_SCHEMA = (f"order_id decimal(38,0), first {DELIVERY}, "
                f"newest struct<delivered_at:timestamp,file_name:string,record_number:bigint,{','.join(f'{c}:string' for c in FIELDS)}>")
FILES_SCHEMA = "file_name string, delivered_at timestamp, valid boolean"
HISTORY_SCHEMA = ("customer_id decimal(38,0), valid_from date, valid_to date, customer_name string, customer_phone string, "
                  "customer_email string, is_current boolean, orders bigint")


def customer_history(orders: DataFrame) -> DataFrame:
    """Each customer's names, phones and emails with the dates they held.

    A day's details come from its greatest order number. Days are compared in
    order, one row per customer and day, and unbroken runs of the same details
    become one row each.
    """
    details = F.struct("customer_name", clean_phone("customer_phone").alias("customer_phone"), clean_email("customer_email").alias("customer_email"))
    days = (stg_orders(orders).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("customer_id", "order_date")
            .agg(F.max(F.struct("order_id", details.alias("details"))).alias("best"), F.count(F.lit(1)).alias("orders")))
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    before = F.lag("best.details").over(by_day)
    starts = days.withColumn("_start", F.when(before.isNull() | ~before.eqNullSafe(F.col("best.details")), F.col("order_date")))
    runs = (starts.withColumn("valid_from", F.last("_start", ignorenulls=True).over(by_day)).groupBy("customer_id", "valid_from")
            .agg(F.any_value("best.details").alias("details"), F.sum("orders").alias("orders")))
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return runs.withColumn("valid_to", following).select(
        "customer_id", "valid_from", "valid_to", "details.*", F.col("valid_to").isNull().alias("is_current"), "orders")


class OrderArchive:
    """The archive kept under ``home``; any session finds it there."""

    def __init__(self, spark: SparkSession, home: str):
        self.spark, self.home, self.files = spark, home.rstrip("/"), Files(spark)

    def _current(self) -> str | None:
        names = [n for n in self.files.list_names(f"{self.home}/merges") if not n.startswith(".")]
        return self.files.read_text(f"{self.home}/merges/{max(names)}") if names else None

    def _read(self, name: str, schema: str) -> DataFrame:
        folder = self._current()
        return self.spark.read.schema(schema).parquet(f"{folder}/{name}") if folder else self.spark.createDataFrame([], schema)

    def merge(self, delivered: DataFrame) -> None:
        """Merge the snapshot files that were not merged before."""
        known = self._read("files", FILES_SCHEMA)
        new = delivered.join(known, "file_name", "left_anti")
        if new.select("file_name").isEmpty():
            return
        folder = f"{self.home}/versions/{uuid.uuid4().hex}"
        records = accepted_records(new, "valid").join(new.select("file_name", "delivered_at"), "file_name")
        versions = records.select(
            to_id("order_id").alias("order_id"), F.struct("delivered_at", "file_name").alias("first"),
            F.struct("delivered_at", "file_name", "record_number", *FIELDS).alias("newest"), "file_name")
        versions.write.parquet(f"{folder}/_new")
        versions = self.spark.read.parquet(f"{folder}/_new")
        # Every valid file has a record, so the others are those without one.
        valid = versions.select("file_name", F.lit(True).alias("valid")).distinct()
        (new.select("file_name", "delivered_at").join(valid, "file_name", "left")
         .select("file_name", "delivered_at", F.coalesce("valid", F.lit(False)).alias("valid"))
         .unionByName(known).write.parquet(f"{folder}/files"))
        (versions.where("order_id is not null").select("order_id", "first", "newest").unionByName(self._read("state", STATE_SCHEMA))
         .groupBy("order_id").agg(F.min("first").alias("first"), F.max("newest").alias("newest")).write.parquet(f"{folder}/state"))
        state = self.spark.read.schema(STATE_SCHEMA).parquet(f"{folder}/state")
        customer_history(state.select(F.col("order_id").cast("string").alias("order_id"), *[F.col(f"newest.{c}") for c in FIELDS])) \
            .write.parquet(f"{folder}/history")
        number = len(self.files.list_names(f"{self.home}/merges")) + 1
        self.files.write_text(f"{self.home}/merges/{number:08d}", folder)

    def table(self) -> DataFrame:
        """One row per order: its newest version, first and last file, and whether
        the latest valid file lacks it."""
        latest = self._read("files", FILES_SCHEMA).where("valid").agg(F.max(F.struct("delivered_at", "file_name"))).first()[0]
        state = self._read("state", STATE_SCHEMA)
        return state.select("order_id", *[F.col(f"newest.{c}") for c in FIELDS], F.col("first.file_name").alias("first_file"),
                            F.col("newest.file_name").alias("last_file"),
                            (F.col("newest.file_name") != (latest.file_name if latest else "")).alias("dropped"))

    def history(self) -> DataFrame:
        """Customers' past and current details with the dates they held."""
        return self._read("history", HISTORY_SCHEMA)
