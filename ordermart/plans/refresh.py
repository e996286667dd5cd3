"""The scheduled refresh: load deliveries, rebuild the marts, check, report.

1. Load every delivered snapshot file into the store (all-or-nothing per
   file; a failed or invalid file keeps the previous snapshot).
2. Rebuild the marts from the published raw snapshot.
3. Run all 65 data checks on the written tables and record the outcome.
4. Serve the weekly top-seller table of that build.

The load report and the check outcome are written beside the build, so the
run leaves an audit trail; failed checks are also logged.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.checks import quality_report
from ordermart.plans.loader import load_snapshots
from ordermart.plans.marts import Build, mart_build
from ordermart.plans.publish import SnapshotStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Refresh:
    loads: DataFrame
    build: Build
    checks: DataFrame
    weekly: DataFrame


def nightly_refresh(spark: SparkSession, files: DataFrame, store: SnapshotStore, location: str,
                    database: str = "marts") -> Refresh:
    loads = load_snapshots(spark, files, store)
    build = mart_build(spark, store.read_current(), location, database)
    loads.write.mode("errorifexists").parquet(f"{build.folder}/_load_report")
    quality_report(build.models).write.mode("errorifexists").parquet(f"{build.folder}/_quality_report")
    checks = spark.read.parquet(f"{build.folder}/_quality_report")
    failed = checks.where(F.col("status") == "fail").select("check_name", "failures").collect()
    for row in failed:
        log.warning("data check failed: %s (%d)", row.check_name, row.failures)
    return Refresh(loads=spark.read.parquet(f"{build.folder}/_load_report"), build=build,
                   checks=checks, weekly=build.models.agg_weekly_product)
