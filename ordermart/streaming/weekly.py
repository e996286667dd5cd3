"""Keep the weekly top-seller table current while raw order rows stream in.

Each micro-batch of raw rows is reduced to partial aggregates and appended to
state folders under the shared folder:

* ``lines/week_start=W/batch_id=B/``: per (week, product, order) the batch's
  unit and revenue sums, so a week's distinct orders can be recounted exactly
  however its lines were split across batches;
* ``names/batch_id=B/``: per product the batch's latest line (date, order,
  position, name);
* ``weekly/week_start=W/``: the weekly measures and flags, recomputed only
  for the weeks the batch touched, from that week's partials.

Every write replaces exactly the partitions of its own batch (dynamic
partition overwrite), so a batch replayed after a failure rewrites the same
files instead of adding rows twice; the stream's checkpoint tracks which input
is done. Late rows for old weeks simply touch those weeks again, and their
flags are recomputed. Product names are joined when the table is read, so a
renamed product never forces a rewrite of every week it sold in. Every few
batches the partials are merged into a new state generation, so reads do not
grow with the number of batches (see ``WeeklyTopSellerState``).
"""

from __future__ import annotations

import json
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.functions import top_seller_flag, week_start
from ordermart.operators import models
from ordermart.schema import RAW_SCHEMA, REVENUE_SUM_TYPE, UNITS_SUM_TYPE
from ordermart.session import Files, stream_reader

MAX_ROWS_PER_FILE = 5_000_000
# Partial sums keep one type in every batch and generation.
PARTIAL_UNITS = "decimal(38,0)"
PARTIAL_REVENUE = "decimal(38,2)"

# Columns of the state folders, partition columns last. They are always read by
# these, so that a folder without rows, or with nothing but unreadable dates, reads well.
LINES_SCHEMA = (f"product_id string, order_id decimal(38,0), units {PARTIAL_UNITS}, revenue {PARTIAL_REVENUE}, "
                "week_start date, batch_id bigint")
NAMES_SCHEMA = ("product_id string, order_date date, order_id decimal(38,0), line_number int, product_name string, "
                "batch_id bigint")
WEEKLY_SCHEMA = ("product_id string, units_sold decimal(28,0), order_count bigint, revenue decimal(30,2), "
                 "is_top_seller int, week_start date")

WEEKLY_COLUMNS = ("week_start", "product_id", "product_name", "units_sold", "order_count",
                  "revenue", "is_top_seller")


class WeeklyTopSellerState:
    """State folders of the streaming weekly table.

    With ``compact_every=k``, every k-th batch first merges all partials so
    far into a new state generation: a fresh folder holding one combined
    partial per (week, product, order) and one latest line per product, made
    current by writing its pointer entry. Reads then touch one partial per
    key plus the batches since, instead of every batch ever written. A
    generation left half-written by a failed attempt has no pointer and is
    never read; a replayed batch finds the pointer and does not merge twice.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 0, tasks_per_week: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.weekly = f"{self.root}/weekly"
        self.checkpoint = f"{self.root}/checkpoint"
        self.compact_every = compact_every
        self.tasks_per_week = tasks_per_week
        self.files = Files(spark)

    def generation(self) -> dict:
        """The current generation: number, folder and last merged batch."""
        folder = f"{self.root}/generations"
        names = [n for n in self.files.list_names(folder) if n.endswith(".json") and not n.startswith(".")]
        if not names:
            return {"number": 0, "folder": self.root, "through": -1}
        return json.loads(self.files.read_text(f"{folder}/{max(names)}"))

    @property
    def lines(self) -> str:
        return f"{self.generation()['folder']}/lines"

    @property
    def names(self) -> str:
        return f"{self.generation()['folder']}/names"

    def _compact(self, gen: dict, through: int) -> None:
        """Merge the partials of batches up to ``through`` into a new generation."""
        number = gen["number"] + 1
        folder = f"{self.root}/generation-{number:06d}-{uuid.uuid4().hex}"
        partials = self._read(f"{gen['folder']}/lines", LINES_SCHEMA).where(F.col("batch_id") <= through)
        merged = (partials.groupBy("week_start", "product_id", "order_id")
                  .agg(F.sum("units").cast(PARTIAL_UNITS).alias("units"),
                       F.sum("revenue").cast(PARTIAL_REVENUE).alias("revenue"))
                  .withColumn("batch_id", F.lit(-1)))
        self._write(merged, f"{folder}/lines", "order_id", "week_start", "batch_id")
        names = (self._read(f"{gen['folder']}/names", NAMES_SCHEMA).where(F.col("batch_id") <= through)
                 .drop("batch_id"))
        latest = (models.latest_per_key(names, ["product_id"], ["order_date", "order_id", "line_number"],
                                        ["product_name"]).withColumn("batch_id", F.lit(-1)))
        self._write(latest, f"{folder}/names", "product_id", "batch_id")
        pointer = f"{self.root}/generations/{number:06d}.json"
        if not self.files.exists(pointer):
            self.files.write_text(pointer, json.dumps({"number": number, "folder": folder,
                                                       "through": through}))

    def _read(self, path: str, schema: str) -> DataFrame:
        """Rows of a state folder; none before its first write."""
        if not self.files.exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _write(self, df: DataFrame, path: str, spread_by: str, *partitions: str) -> None:
        """Replace exactly the given partitions, with a few files per value.

        Rows are grouped by the partition columns and a bounded share of
        ``spread_by``: a busy week is written by up to ``tasks_per_week``
        tasks, and no partition gets a file from every task of a large job.
        """
        share = F.pmod(F.xxhash64(spread_by), F.lit(self.tasks_per_week))
        (df.repartition(*partitions, share).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
         .partitionBy(*partitions).parquet(path))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        gen = self.generation()
        if (self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0
                and gen["through"] < batch_id - 1):
            self._compact(gen, batch_id - 1)
        items = models.stg_order_items(models.stg_orders(batch.select(*RAW_SCHEMA.fieldNames())))
        lines = items.where(F.col("product_id").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            partials = (lines.groupBy(week_start("order_date").alias("week_start"), "product_id",
                                      "order_id")
                        .agg(F.sum("quantity").cast(PARTIAL_UNITS).alias("units"),
                             F.sum("line_revenue").cast(PARTIAL_REVENUE).alias("revenue"))
                        .withColumn("batch_id", F.lit(batch_id)))
            self._write(partials, self.lines, "order_id", "week_start", "batch_id")
            names = (models.latest_per_key(lines, ["product_id"],
                                           ["order_date", "order_id", "line_number"], ["product_name"])
                     .withColumn("batch_id", F.lit(batch_id)))
            self._write(names, self.names, "product_id", "batch_id")
            touched = lines.select(week_start("order_date").alias("week_start")).distinct()
            self._write(self._weekly_for(touched), self.weekly, "product_id", "week_start")
        finally:
            lines.unpersist()

    def _weekly_for(self, weeks: DataFrame) -> DataFrame:
        """Measures and flags of the given weeks from all their partials.

        The semi-join on the partition column lets Spark prune the partial
        folders to the touched weeks. NULL weeks are matched null-safely.
        """
        partials = self._read(self.lines, LINES_SCHEMA)
        picked = partials.join(weeks, partials["week_start"].eqNullSafe(weeks["week_start"]),
                               "left_semi")
        per_order = picked.groupBy("week_start", "product_id", "order_id").agg(
            F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
        weekly = per_order.groupBy("week_start", "product_id").agg(
            F.sum("units").cast(UNITS_SUM_TYPE).alias("units_sold"),
            F.count("order_id").alias("order_count"),
            F.sum("revenue").cast(REVENUE_SUM_TYPE).alias("revenue"))
        return weekly.withColumn("is_top_seller", top_seller_flag("revenue", "week_start"))

    def table(self) -> DataFrame:
        """The current weekly top-seller table."""
        names = self._read(self.names, NAMES_SCHEMA).drop("batch_id")
        latest = models.latest_per_key(names, ["product_id"], ["order_date", "order_id", "line_number"],
                                       ["product_name"]).select("product_id", "product_name")
        weekly = self._read(self.weekly, WEEKLY_SCHEMA)
        return weekly.join(latest, "product_id", "inner").select(*WEEKLY_COLUMNS)


def start_weekly_stream(spark: SparkSession, folder: str, state: WeeklyTopSellerState,
                        table: str = "order_rows", max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet files of raw order rows (``<folder>/<table>.parquet``)."""
    reader, source = stream_reader(spark, folder, table, RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (reader.parquet(source).writeStream
              .foreachBatch(state.process_batch)
              .option("checkpointLocation", state.checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
