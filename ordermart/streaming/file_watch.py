"""Streaming form of the loader: publish each valid snapshot file as it arrives.

Snapshot files arrive as rows of Parquet files in a watched folder. Each
micro-batch runs the loader over its files in delivery order against one
store. The stream's checkpoint keeps which input was consumed; the store's
ledger keeps which deliveries were finished, so a batch replayed after a
failure skips finished files and each file is handled once. Publication is
all-or-nothing per file, exactly as in the batch loader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordermart.plans.loader import load_snapshots
from ordermart.plans.publish import SnapshotStore
from ordermart.session import stream_reader

SNAPSHOT_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])


def start_file_watch(spark: SparkSession, folder: str, store: SnapshotStore, checkpoint: str,
                     table: str = "snapshot_files", available_now: bool = True) -> StreamingQuery:
    """Watch ``<folder>/<table>.parquet`` for snapshot-file rows and load each
    batch into ``store``."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_snapshots(spark, batch, store)

    reader, source = stream_reader(spark, folder, table, SNAPSHOT_FILES_SCHEMA)
    writer = (reader.parquet(source).writeStream
              .foreachBatch(load_batch).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
