"""Streams end with exactly the batch results, across batches and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.operators import models
from ordermart.session import new_run_folder
from ordermart.streaming import weekly as weekly_stream


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_weekly_stream_with_late_rows_and_a_restart(spark, data_root):
    raw = jobs.raw_orders(spark, os.path.join(data_root, "sf0.001"))
    run = new_run_folder(spark, "tests")
    source = f"{run}/incoming/order_rows.parquet"
    # Rows arrive in two deliveries: early dates first, the oldest rows last.
    ordered = raw.withColumn("_late", F.col("order_date") < "2023-06-01")
    ordered.where(~F.col("_late")).drop("_late").repartition(3).write.parquet(f"{source}/part=1")
    state = weekly_stream.WeeklyTopSellerState(spark, f"{run}/state")
    weekly_stream.start_weekly_stream(spark, f"{run}/incoming", state,
                                      max_files_per_trigger=1).awaitTermination()
    first = state.table().count()
    ordered.where(F.col("_late")).drop("_late").repartition(2).write.parquet(f"{source}/part=2")
    restarted = weekly_stream.WeeklyTopSellerState(spark, f"{run}/state")
    weekly_stream.start_weekly_stream(spark, f"{run}/incoming", restarted,
                                      max_files_per_trigger=1).awaitTermination()
    assert first > 0
    assert rows(restarted.table()) == rows(models.build_models(raw).agg_weekly_product)


def test_batches_without_lines_or_dates(spark, data_root):
    raw = jobs.raw_orders(spark, os.path.join(data_root, "sf0.001"))
    state = weekly_stream.WeeklyTopSellerState(spark, new_run_folder(spark, "tests"), compact_every=2)
    assert state.table().count() == 0
    undated = raw.withColumn("order_date", F.lit("soon"))
    batches = [raw.limit(0), raw.withColumn("order_items", F.lit("[]")), undated, raw]
    for number, batch in enumerate(batches):
        state.process_batch(batch, number)
        seen = batches[0]
        for own in batches[:number + 1]:
            seen = seen.union(own)
        assert rows(state.table()) == rows(models.build_models(seen).agg_weekly_product)


def test_stream_over_an_empty_table(spark, data_root):
    folder = new_run_folder(spark, "tests")
    jobs.raw_orders(spark, os.path.join(data_root, "sf0.001")).limit(0).write.parquet(f"{folder}/order_rows.parquet")
    assert jobs.weekly_top_sellers_stream(spark, folder).count() == 0


def test_replayed_batch_counts_once(spark, data_root):
    raw = jobs.raw_orders(spark, os.path.join(data_root, "sf0.001"))
    state = weekly_stream.WeeklyTopSellerState(spark, new_run_folder(spark, "tests"))
    state.process_batch(raw, 0)
    state.process_batch(raw, 0)
    assert rows(state.table()) == rows(models.build_models(raw).agg_weekly_product)


def test_compacted_state_gives_the_same_table(spark, data_root):
    raw = jobs.raw_orders(spark, os.path.join(data_root, "sf0.001"))
    state = weekly_stream.WeeklyTopSellerState(spark, new_run_folder(spark, "tests"), compact_every=2)
    # Every row lands in exactly one of six batches.
    part = F.pmod(F.xxhash64("order_id", "customer_id", "order_items"), F.lit(6))
    for batch_id in range(6):
        state.process_batch(raw.where(part == batch_id), batch_id)
    state.process_batch(raw.where(part == 4), 4)
    assert state.generation()["number"] == 2 and state.generation()["through"] == 3
    assert rows(state.table()) == rows(models.build_models(raw).agg_weekly_product)
