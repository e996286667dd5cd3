"""Ready-to-run jobs over a folder of input tables.

Each function takes a session and the folder that holds the Parquet tables
(``order_rows.parquet``, ``snapshot_files.parquet``, ...), and returns the
job's result as a lazy DataFrame. Jobs that must write (publishing, mart
builds, streams) write under the session's shared folder
(``spark.checkpoint.dir``) in a fresh run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import behaviour, checks, identities, models, profiles, quantiles, reports, restatements
from ordermart.plans import loader, marts, quarantine, refresh
from ordermart.plans.archive import OrderArchive
from ordermart.plans.daily import DailyRuns
from ordermart.plans.publish import SnapshotStore
from ordermart.sources import csv_folder, load_log, snapshots
from ordermart.session import new_run_folder, read_table
from ordermart.streaming import bursts, file_watch
from ordermart.streaming import weekly as weekly_stream


def raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order snapshot table (eight text columns)."""
    return read_table(spark, folder, "order_rows")


def _models(spark: SparkSession, folder: str) -> models.Models:
    """The models of one snapshot, composed lazily (for single-model jobs)."""
    return models.build_models(raw_orders(spark, folder))


def _mart_table(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    return marts.write_table(spark, rows, name, new_run_folder(spark, name))


# ---- models ---------------------------------------------------------------

def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows typed: numeric ids, strict date, money total, parsed items; nothing removed."""
    return _models(spark, folder).stg_orders


def stg_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Item arrays flattened to typed lines keyed by order and zero-based position."""
    return _models(spark, folder).stg_order_items


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's attributes from their latest order, contacts cleaned."""
    return _models(spark, folder).stg_customers


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1 customer dimension; written as a table that replaces
    the previous build."""
    return _mart_table(spark, "dim_customer", _models(spark, folder).dim_customer)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """One row per exact product code with the name of its latest line; written as a table that replaces
    the previous build."""
    return _mart_table(spark, "dim_product", _models(spark, folder).dim_product)


def fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order header fact, one row per staged row; written as a table that replaces
    the previous build."""
    return _mart_table(spark, "fct_orders", _models(spark, folder).fct_orders)


def fct_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order line fact, one row per array position, without the name; written as a table that replaces
    the previous build."""
    return _mart_table(spark, "fct_order_items", _models(spark, folder).fct_order_items)


def weekly_top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: weekly units, distinct orders and revenue per product, with
    the current product name and every tied revenue leader flagged."""
    return _models(spark, folder).agg_weekly_product


def clean_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw phone with its cleaned value (quotes, spaces, placeholders)."""
    return profiles.clean_phones(raw_orders(spark, folder))


def clean_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw email with its cleaned value (plain address or NULL)."""
    return profiles.clean_emails(raw_orders(spark, folder))


def latest_order_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer the latest order by date then number, with the row count."""
    return models.latest_order_per_customer(_models(spark, folder).stg_orders)


def latest_line_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per product code the line that names it, with the line count."""
    return models.latest_line_per_product(_models(spark, folder).stg_order_items)


def product_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each product code's names with first and last order date and lines."""
    return models.product_name_history(_models(spark, folder).stg_order_items)


def order_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Each order date with the Monday starting its week and its row count."""
    return models.order_weeks(_models(spark, folder).stg_orders)


def weekly_order_count_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly rows flagged where the distinct order count is the week's highest."""
    return models.weekly_order_count_leaders(_models(spark, folder).agg_weekly_product)


def tied_top_seller_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks where several products share the highest revenue, with the products."""
    return models.tied_top_seller_weeks(_models(spark, folder).agg_weekly_product)


def weekly_revenue_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-week totals across products, distinct orders counted once per week."""
    return models.weekly_revenue_totals(_models(spark, folder).fct_order_items)


def weekly_order_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly product rows with sketch-estimated distinct orders and exact revenue."""
    return models.weekly_order_count_approx(_models(spark, folder).fct_order_items)


# ---- buying behaviour -------------------------------------------------------

def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of product codes sharing an order, with how much more often than chance."""
    return behaviour.products_bought_together(_models(spark, folder).fct_order_items)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by the week of their first order: who orders again, and for how much."""
    m = _models(spark, folder)
    return behaviour.customer_retention(m.fct_orders, m.fct_order_items)


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose price differs from the product's line before."""
    return behaviour.price_changes(_models(spark, folder).fct_order_items)


def sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units that each product is expected to sell in each of the next four weeks."""
    return behaviour.sales_forecast(weekly_top_sellers(spark, folder))


def customer_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Customer numbers that share phones or emails, grouped into identities."""
    return identities.customer_identities(_models(spark, folder).stg_orders)


def order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile order values of 1, 4, 13 and 52 weeks,
    answered from the weekly summaries that this job stores."""
    stored = f"{new_run_folder(spark, 'order_value_quantiles')}/weekly_summaries"
    quantiles.summarise_weeks(_models(spark, folder).fct_orders).write.parquet(stored)
    return quantiles.period_quantiles(spark.read.parquet(stored))


# ---- data checks ----------------------------------------------------------

def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts for the 43 declared not-null columns of the raw table and models."""
    return checks.not_null_violations(_models(spark, folder), checks.SELECTIONS)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key values occurring more than once, for the 8 declared unique keys."""
    return checks.duplicate_keys(_models(spark, folder))


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign key values with no parent row, for the 5 declared relationships."""
    raw = raw_orders(spark, folder)
    orders = models.stg_orders(raw)
    # Five relationships read the lines; the checkpoint parses the items once.
    return checks.orphan_keys(models.build_models(raw, orders, models.stg_order_items(orders).checkpoint()))


def flag_values_outside(spark: SparkSession, folder: str) -> DataFrame:
    """Top-seller flag values other than 0 and 1."""
    return checks.flag_values_outside(_models(spark, folder).agg_weekly_product)


def raw_contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with non-digit ids, blank names, bad dates or bad totals."""
    return checks.raw_contract_violations(raw_orders(spark, folder))


def items_not_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders whose items are missing, unparsable, not an array or empty."""
    return checks.items_not_arrays(_models(spark, folder).stg_orders)


def item_contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Array elements breaking the item rules, as (order_id, line_number)."""
    return checks.item_contract_violations(_models(spark, folder).stg_orders)


def order_item_grain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """(order_id, line_number) pairs on more than one line."""
    return checks.order_item_grain_violations(_models(spark, folder).fct_order_items)


def weekly_grain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """(week_start, product_id) pairs on more than one weekly row."""
    return checks.weekly_grain_violations(_models(spark, folder).agg_weekly_product)


def order_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose header total is off the line sum by more than 0.01."""
    m = _models(spark, folder)
    return checks.order_total_mismatches(m.fct_orders, m.fct_order_items)


def source_count_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Entities whose counts disagree between raw, staged and fact tables."""
    m = _models(spark, folder)
    return checks.source_count_mismatches(m.raw, m.stg_orders, m.fct_orders, m.fct_order_items)


def weekly_results_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the weekly table and an independent recomputation."""
    m = _models(spark, folder)
    return checks.weekly_results_mismatches(m.fct_order_items, m.agg_weekly_product)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """One-row money reconciliation of lines, weekly rows and header totals."""
    return checks.revenue_reconciliation(_models(spark, folder))


# ---- profiles of the raw text ----------------------------------------------

def profile_source_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct order and customer id texts, first and last readable date."""
    return profiles.profile_source_summary(raw_orders(spark, folder))


def profile_source_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    """As profile_source_summary with sketch-estimated distinct counts."""
    return profiles.profile_source_summary_approx(raw_orders(spark, folder))


def profile_top_phones(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent raw phone values."""
    return profiles.profile_top_phones(raw_orders(spark, folder))


def profile_invalid_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose email is not a plain address after cleaning."""
    return profiles.profile_invalid_emails(raw_orders(spark, folder))


def profile_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-text count of orders whose total is unreadable or off the lines (strict)."""
    return profiles.profile_total_mismatches(raw_orders(spark, folder))


def profile_product_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Line count and distinct prices per raw product code and name (strict)."""
    return profiles.profile_product_prices(raw_orders(spark, folder))


def profile_top_seller_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-text count of weeks each product code led revenue (strict)."""
    return profiles.profile_top_seller_weeks(raw_orders(spark, folder))


def snapshot_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Seventeen whole-snapshot metrics computed from the raw text."""
    return profiles.snapshot_profile(raw_orders(spark, folder), snapshot_files(spark, folder))


def contact_defect_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Phone placeholders and invalid emails per raw row and per customer."""
    m = _models(spark, folder)
    return profiles.contact_defect_counts(m.raw, m.dim_customer)


def duplicate_product_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows listing one product code on several elements."""
    return profiles.duplicate_product_orders(raw_orders(spark, folder))


# ---- mart reports -----------------------------------------------------------

def verify_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the raw table and the four mart tables."""
    return reports.verify_row_counts(_models(spark, folder))


def verify_weekly_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct weeks and week-product rows of the weekly table."""
    return reports.verify_weekly_coverage(_models(spark, folder).agg_weekly_product)


def verify_top_seller_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged weeks per product in the weekly table."""
    return reports.verify_top_seller_weeks(_models(spark, folder).agg_weekly_product)


def verify_week_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly rows of the week starting 2024-05-27, highest revenue first."""
    return reports.verify_week_detail(_models(spark, folder), "2024-05-27")


def verify_missing_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose cleaned phone or email is missing."""
    return reports.verify_missing_contacts(_models(spark, folder).dim_customer)


# ---- snapshot files and the loader -------------------------------------------

def snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered snapshot files (file_name, delivered_at, content bytes)."""
    return read_table(spark, folder, "snapshot_files")


def snapshot_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of each loader rule per delivered file."""
    return snapshots.snapshot_validate(snapshot_files(spark, folder))


def source_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Byte size and SHA-256 of each delivered file."""
    return snapshots.source_fingerprint(snapshot_files(spark, folder))


def repeated_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered files whose bytes repeat an earlier delivery."""
    return snapshots.repeated_snapshot_files(snapshot_files(spark, folder))


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid delivery, order ids added, dropped, changed and unchanged
    against the previous valid delivery."""
    return snapshots.snapshot_changes(snapshot_files(spark, folder))


def weekly_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly product figures that each valid delivery adds, removes or changes."""
    return restatements.weekly_restatements(snapshot_files(spark, folder))


def csv_strict_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the delivered files a strict CSV reader accepts."""
    return snapshots.csv_strict_scan(snapshot_files(spark, folder))


def load_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each logged load attempt's candidate could be published."""
    return load_log.load_gate(read_table(spark, folder, "load_attempts"),
                              read_table(spark, folder, "copy_results"))


def load_attempt_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per logged attempt: file digest, counts and whether it published."""
    return load_log.load_attempt_report(read_table(spark, folder, "load_attempts"),
                                        read_table(spark, folder, "copy_results"),
                                        snapshot_files(spark, folder))


def load_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of failed loads per file, and whether a later load ended them."""
    return load_log.load_incidents(read_table(spark, folder, "load_attempts"), read_table(spark, folder, "copy_results"))


def snapshot_validate_only(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and fingerprint every delivered file; writes nothing."""
    return loader.validate_only(snapshot_files(spark, folder))


def _store(spark: SparkSession, job: str, home: str | None = None) -> SnapshotStore:
    """The store in the folder ``home``, which a later session finds again, or a fresh one."""
    return SnapshotStore(spark, home or new_run_folder(spark, job))


def snapshot_load(spark: SparkSession, folder: str, home: str | None = None) -> DataFrame:
    """Load every delivery; one report row per file. With ``home``, the folder
    of a lasting store, a later call goes on from what it holds."""
    return loader.load_snapshots(spark, snapshot_files(spark, folder), _store(spark, "snapshot_load", home))


def snapshot_publish(spark: SparkSession, folder: str, home: str | None = None) -> DataFrame:
    """The published raw table after loading every delivery in order."""
    store = _store(spark, "snapshot_publish", home)
    loader.load_snapshots(spark, snapshot_files(spark, folder), store)
    return store.read_current()


def published_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivery into a new store and list each version the raw
    table pointed to, in publication order, to audit what readers saw."""
    store = _store(spark, "published_versions")
    loader.load_snapshots(spark, snapshot_files(spark, folder), store)
    return store.history()


def snapshot_load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the loader at several points, restart it each time, and return the
    published raw table after the final, uninterrupted run."""
    files = snapshot_files(spark, folder)
    store = _store(spark, "snapshot_load_restart")
    last, left = files.count() - 1, []
    for stop_at in (("staged", 0), ("gated", last), ("published", last), ("recorded", 0)):
        try:
            loader.load_snapshots(spark, files, store, stop_at=stop_at)
        except loader.LoadInterrupted as stopped:
            left.append(stopped.candidates)
    loader.load_snapshots(spark, files, store)
    for candidates in left:  # of the runs that this job itself stopped
        if store.files.exists(candidates):
            store.files.delete(candidates)
    return store.read_current()


def load_csv_folder(spark: SparkSession, deliveries: str, home: str | None = None) -> DataFrame:
    """The published raw table after loading a folder of CSV files in order."""
    store = _store(spark, "load_csv_folder", home)
    loader.load_snapshots(spark, csv_folder.delivered_files(spark, deliveries), store)
    return store.read_current()


# ---- mart builds -------------------------------------------------------------

def mart_build(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the star schema from the raw snapshot; rows per object."""
    return marts.mart_build(spark, raw_orders(spark, folder), new_run_folder(spark, "mart_build")).report


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """All 65 data checks, run on the tables of a fresh build."""
    build = marts.mart_build(spark, raw_orders(spark, folder), new_run_folder(spark, "quality_report"))
    return checks.quality_report(build.models)


def nightly_refresh(spark: SparkSession, folder: str, home: str | None = None) -> DataFrame:
    """Load deliveries, rebuild and check the marts, serve the weekly table.

    A nightly schedule passes the same ``home`` each time, so that a night
    without a valid delivery keeps the snapshot of the night before.
    """
    run = home or new_run_folder(spark, "nightly_refresh")
    done = refresh.nightly_refresh(spark, snapshot_files(spark, folder),
                                   SnapshotStore(spark, f"{run}/store"), f"{run}/marts")
    return done.weekly


def daily_refresh_runs(spark: SparkSession, folder: str, home: str | None = None) -> DataFrame:
    """Load, mart build and checks once per delivery day; one audit row per run.

    A schedule passes the same ``home`` each time: days that have run are skipped.
    """
    return DailyRuns(spark, home or new_run_folder(spark, "daily_refresh_runs")).run_all(snapshot_files(spark, folder))


def _archive(spark: SparkSession, folder: str, home: str | None) -> OrderArchive:
    archive = OrderArchive(spark, home or new_run_folder(spark, "order_archive"))
    archive.merge(snapshot_files(spark, folder))
    return archive


def order_archive(spark: SparkSession, folder: str, home: str | None = None) -> DataFrame:
    """Every order ever delivered in its newest version. A later call with the
    same ``home`` merges only files that are new."""
    return _archive(spark, folder, home).table()


def customer_history(spark: SparkSession, folder: str, home: str | None = None) -> DataFrame:
    """Customers' past names, phones and emails with the dates they held, from
    the same archive as ``order_archive``."""
    return _archive(spark, folder, home).history()


def order_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows kept out of the marts, with the reasons; the accepted orders are
    written beside them and built into marts of their own."""
    return quarantine.split_orders(spark, raw_orders(spark, folder), new_run_folder(spark, "order_quarantine")).quarantined


# ---- streams -----------------------------------------------------------------

def weekly_top_sellers_stream(spark: SparkSession, folder: str, home: str | None = None) -> DataFrame:
    """Stream the raw order rows into the incrementally kept weekly table and
    return the table once all available input is processed. A later call with
    the same ``home`` reads only what has arrived since."""
    state = weekly_stream.WeeklyTopSellerState(spark, home or new_run_folder(spark, "weekly_top_sellers_stream"),
                                               compact_every=50)
    query = weekly_stream.start_weekly_stream(spark, folder, state)
    query.awaitTermination()
    return state.table()


def snapshot_file_watch(spark: SparkSession, folder: str, home: str | None = None) -> DataFrame:
    """Stream the delivered snapshot files through the loader and return the
    published raw table once every available file is processed. A later call
    with the same ``home`` reads only what has arrived since."""
    run = home or new_run_folder(spark, "snapshot_file_watch")
    store = SnapshotStore(spark, f"{run}/store")
    query = file_watch.start_file_watch(spark, folder, store, f"{run}/checkpoint")
    query.awaitTermination()
    return store.read_current()


def order_bursts_stream(spark: SparkSession, folder: str, home: str | None = None) -> DataFrame:
    """Stream the raw order rows into bursts of orders per customer and return
    them once all available input is processed. A later call with the same
    ``home`` reads only what has arrived since."""
    state = bursts.BurstState(spark, home or new_run_folder(spark, "order_bursts_stream"))
    bursts.start_burst_stream(spark, folder, state).awaitTermination()
    return state.table()
