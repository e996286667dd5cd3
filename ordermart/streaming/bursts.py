"""Follow bursts of orders by one customer while raw order rows stream in.

A burst is a run of a customer's orders with at most seven days from one order
date to the next. Old orders may arrive last and join two bursts, so no row is
ever too late: instead of a watermark, the distinct (customer, date, order)
rows are kept, dealt into buckets by customer. Each batch adds its own rows
and recomputes only the buckets that it touches.

Every write replaces exactly the partitions of its batch or bucket, so a batch
that is replayed after a stop changes nothing. The bursts of all other buckets
stay readable throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.operators import models
from ordermart.schema import RAW_SCHEMA
from ordermart.session import Files, stream_reader

GAP_DAYS = 7
SEEN_SCHEMA = "customer_id decimal(38,0), order_date date, order_id decimal(38,0), bucket int, batch_id bigint"
BURSTS_SCHEMA = "customer_id decimal(38,0), started date, ended date, orders bigint, bucket int"


def find_bursts(seen: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Bursts of at least two different orders: customer_id, started, ended, orders.

    Runs are cut on each customer's distinct dates, a list that stays short for
    a customer with a third of all orders too.
    """
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    opens = F.coalesce(F.datediff("order_date", F.lag("order_date").over(by_date)) > gap_days, F.lit(True))
    days = (seen.select("customer_id", "order_date").distinct().withColumn("_start", F.when(opens, F.col("order_date")))
            .withColumn("started", F.last("_start", ignorenulls=True).over(by_date)).drop("_start"))
    return (seen.join(days, ["customer_id", "order_date"]).groupBy("customer_id", "started")
            .agg(F.max("order_date").alias("ended"), F.countDistinct("order_id").alias("orders")).where("orders > 1"))


class BurstState:
    """State folders of the stream under ``root``; any session can read the bursts."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self.checkpoint = f"{self.root}/checkpoint"

    def _read(self, name: str, schema: str) -> DataFrame:
        if not Files(self.spark).exists(f"{self.root}/{name}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

    def _write(self, rows: DataFrame, name: str, *partitions: str) -> None:
        (rows.repartition(*partitions, F.pmod(F.xxhash64("customer_id"), F.lit(8))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(f"{self.root}/{name}"))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("customer_id"), F.lit(self.buckets)).cast("int")
        new = (models.fct_orders(models.stg_orders(batch.select(*RAW_SCHEMA.fieldNames())))
               .dropna(subset=["customer_id", "order_date", "order_id"])
               .select("customer_id", "order_date", "order_id", bucket.alias("bucket")).distinct())
        self._write(new.withColumn("batch_id", F.lit(batch_id)), "seen", "bucket", "batch_id")
        seen = self._read("seen", SEEN_SCHEMA)
        touched = [r.bucket for r in seen.where(F.col("batch_id") == batch_id).select("bucket").distinct().collect()]
        bursts = find_bursts(seen.where(F.col("bucket").isin(touched)))
        self._write(bursts.withColumn("bucket", bucket), "bursts", "bucket")

    def table(self) -> DataFrame:
        """The current bursts."""
        return self._read("bursts", BURSTS_SCHEMA).drop("bucket")


def start_burst_stream(spark: SparkSession, folder: str, state: BurstState, table: str = "order_rows",
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet files of raw order rows (``<folder>/<table>.parquet``)."""
    reader, source = stream_reader(spark, folder, table, RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = reader.parquet(source).writeStream.foreachBatch(state.process_batch).option("checkpointLocation", state.checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
