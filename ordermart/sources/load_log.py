"""The loader's attempt log: gate decisions and the per-attempt audit report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.sources.snapshots import source_fingerprint


# Reference SQL (DuckDB, over ``load_attempts`` and ``copy_results``).
LOAD_GATE_SQL = """
WITH a AS (SELECT DISTINCT * FROM load_attempts),
r AS (
  SELECT attempt_id, count(*) AS results, sum(rows_loaded) AS rows_loaded,
         CASE WHEN count(*) = count(errors_seen) THEN sum(errors_seen) END AS errors,
         bool_and(coalesce(status = 'LOADED' AND errors_seen = 0, false)) AS clean
  FROM (SELECT DISTINCT * FROM copy_results)
  GROUP BY attempt_id)
SELECT a.attempt_id, a.expected_rows, coalesce(r.results, 0)::BIGINT AS results,
       r.rows_loaded::BIGINT AS rows_loaded, r.errors::BIGINT AS errors,
       coalesce(a.mode = 'load' AND a.raised_error IS NULL AND a.expected_rows IS NOT NULL
                AND coalesce(r.results, 0) >= 1 AND r.clean
                AND r.rows_loaded = a.expected_rows AND a.candidate_rows = a.expected_rows,
                false) AS ok
FROM a LEFT JOIN r USING (attempt_id)
"""

LOAD_ATTEMPT_REPORT_SQL = """
WITH g AS (""" + LOAD_GATE_SQL + """),
a AS (SELECT DISTINCT * FROM load_attempts),
f AS (SELECT file_name, sha256(content) AS sha256 FROM snapshot_files)
SELECT a.attempt_id, a.file_name, a.mode, timezone('UTC', a.requested_at) AS requested_at,
       f.sha256, a.expected_rows AS source_rows,
       CASE WHEN g.ok THEN a.candidate_rows END AS rows_loaded,
       coalesce(g.ok, false) AS published
FROM a LEFT JOIN g USING (attempt_id) LEFT JOIN f USING (file_name)
"""


def load_gate(attempts: DataFrame, results: DataFrame) -> DataFrame:
    """Whether each logged attempt's candidate could be published.

    An attempt passes only when it is a ``load``, raised nothing, was
    validated, reported at least one bulk-load result, every result is
    ``LOADED`` with zero errors, and both the reported and the recounted rows
    equal the validated count. Identical repeated log rows count once.
    """
    a = attempts.dropDuplicates(["attempt_id"])
    r = (results.groupBy("attempt_id")
         .agg(F.count(F.lit(1)).alias("results"),
              F.sum("rows_loaded").alias("rows_loaded"),
              F.when(F.count_if(F.col("errors_seen").isNull()) == 0, F.sum("errors_seen"))
              .alias("errors"),
              F.bool_and(F.coalesce((F.col("status") == "LOADED") & (F.col("errors_seen") == 0),
                                    F.lit(False))).alias("_clean")))
    j = a.join(r, "attempt_id", "left")
    results_n = F.coalesce(F.col("results"), F.lit(0)).cast("bigint")
    ok = F.coalesce(
        (F.col("mode") == "load") & F.col("raised_error").isNull()
        & F.col("expected_rows").isNotNull() & (results_n >= 1) & F.col("_clean")
        & (F.col("rows_loaded") == F.col("expected_rows"))
        & (F.col("candidate_rows") == F.col("expected_rows")), F.lit(False))
    return j.select("attempt_id", "expected_rows", results_n.alias("results"),
                    F.col("rows_loaded").cast("bigint").alias("rows_loaded"),
                    F.col("errors").cast("bigint").alias("errors"), ok.alias("ok"))


def load_attempt_report(attempts: DataFrame, results: DataFrame, files: DataFrame) -> DataFrame:
    """Per attempt: the file's fingerprint, its counts and whether it published.

    Digests are computed where the file bytes are read, so only the 64-character
    digest, never the file content, crosses the shuffle to meet the attempts.
    """
    gate = load_gate(attempts, results).select("attempt_id", "ok")
    prints = source_fingerprint(files).select("file_name", "sha256")
    a = attempts.dropDuplicates(["attempt_id"])
    return (a.join(gate, "attempt_id", "left").join(prints, "file_name", "left")
            .select("attempt_id", "file_name", "mode", "requested_at", "sha256",
                    F.col("expected_rows").alias("source_rows"),
                    F.when(F.col("ok"), F.col("candidate_rows")).alias("rows_loaded"),
                    F.coalesce(F.col("ok"), F.lit(False)).alias("published")))


def load_incidents(attempts: DataFrame, results: DataFrame) -> DataFrame:
    """Unbroken runs of failed loads of one file: when they began, how many
    attempts failed, the last error, and the successful load that ended them.

    An incident without ``resolved_at`` is open and needs someone's attention.
    Attempts that only validate play no part.
    """
    gate = load_gate(attempts, results).select("attempt_id", "ok")
    loads = attempts.dropDuplicates(["attempt_id"]).where("mode = 'load'").join(gate, "attempt_id")
    earlier = (Window.partitionBy("file_name").orderBy("requested_at", "attempt_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    # Each success closes its run: it counts with the failures before it.
    runs = loads.withColumn("_run", F.coalesce(F.count_if("ok").over(earlier), F.lit(0)))
    failed = F.when(~F.col("ok"), F.struct("requested_at", "attempt_id", "raised_error"))
    return (runs.groupBy("file_name", "_run")
            .agg(F.min(failed).alias("first"), F.max(failed).alias("last"), F.count_if(~F.col("ok")).alias("attempts"),
                 F.max(F.when(F.col("ok"), F.col("requested_at"))).alias("resolved_at"))
            .where("attempts > 0")
            .select("file_name", F.col("first.attempt_id").alias("first_attempt"), F.col("first.requested_at").alias("started_at"),
                    "attempts", F.col("last.raised_error").alias("last_error"), "resolved_at"))
