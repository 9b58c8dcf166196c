"""Ready-to-run reports over a folder of the project's tables.

Each function takes a session and the folder holding the tables
(see :mod:`clicktrends.tables`) and returns the report as a DataFrame. The
work is in :mod:`clicktrends.plans`; these only wire tables to plans, and for
the reports that must leave files behind (CSV export, round trips, the
catalog) they write under a new folder in the session's shared checkpoint
location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrends import tables
from clicktrends.plans import (
    click_rate,
    click_store,
    day_ranges,
    incremental,
    landing,
    listing,
    reach,
    recovery,
    report,
    single_clicks,
    trend,
    wide_table,
)
from clicktrends.functions.files import epoch_micros
from clicktrends.plans.jobs import export_report
from clicktrends.session import new_run_dir
from clicktrends.sources.clean_table import read_clean, write_clean
from clicktrends.sources.report_csv import read_report_csv, write_report_csv

# ---- clean table ------------------------------------------------------------


def clean_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The older clean table in the current clean-table columns (repeats kept, 'null' and '' kept as text)."""
    return tables.clean_history_table(spark, folder)


def clean_table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table written as day-partitioned Parquet and read back unchanged (NULL day included)."""
    out = new_run_dir(spark, "clean-roundtrip")
    write_clean(tables.clean_history_table(spark, folder), out, mode="overwrite")
    return read_clean(spark, out)


def repair_doubled_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The older clean table written by day, cleared of rows stored twice and read back."""
    out = new_run_dir(spark, "clean-repair")
    write_clean(tables.clean_history_table(spark, folder), out, mode="overwrite")
    incremental.repair_doubled_loads(spark, out)
    return read_clean(spark, out)


def publisher_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per publisher and day, the NULL day its own group."""
    return report.publisher_daily_totals(tables.clean_history_table(spark, folder))


def distinct_publishers(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct publisher id with its clean rows and distinct files."""
    return report.distinct_publishers(tables.clean_history(spark, folder))


def publisher_day_axis(spark: SparkSession, folder: str) -> DataFrame:
    """Each publisher's sorted dated days, plus the overall day axis (NULL publisher)."""
    return report.publisher_day_axis(tables.clean_history_table(spark, folder))


def publisher_total_per_row(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean row with its publisher's all-time total attached."""
    rows = tables.clean_history(spark, folder).select("publisher_id", "actual_file", "path", "total_clicks")
    return report.publisher_total_per_row(rows).select(
        "publisher_id", "actual_file", "path", "total_clicks", "publisher_total")


def publisher_dense_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every publisher's all-time total and dense rank, highest first."""
    return report.publisher_dense_rank(tables.clean_history_table(spark, folder))


def top_publishers_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Publishers holding the five highest distinct all-time totals, ties kept."""
    return report.top_publishers_with_ties(tables.clean_history_table(spark, folder), k=5)


def top_publishers_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report, exported as one CSV file and returned as read back from it."""
    out = new_run_dir(spark, "top-publishers-csv")
    return export_report(spark, tables.clean_history_table(spark, folder), out, k=5)


def report_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The top-five report written as one header-less CSV file and read back."""
    out = new_run_dir(spark, "report-csv")
    write_report_csv(report.top_publishers_report(tables.clean_history_table(spark, folder), 5), out)
    return read_report_csv(spark, out)


def report_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 rows of the top-five report, numbered, in report order."""
    return report.report_preview(tables.clean_history_table(spark, folder), k=5, n=20)


def scaled_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Dated daily clicks per publisher with the total floored to thousands."""
    return report.scaled_daily_totals(tables.clean_history_table(spark, folder), unit=1000)


def top_publishers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the publishers with the five highest distinct daily totals, ties kept."""
    return report.top_publishers_per_day(tables.clean_history_table(spark, folder), k=5)


def daily_distinct_publishers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct publishers and clicks per day."""
    return report.daily_distinct_publishers(tables.clean_history_table(spark, folder))


def clean_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, files, publishers and clicks of each day partition of the clean table."""
    return report.clean_partition_summary(tables.clean_history(spark, folder))


def repeated_clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per leaf folder, clean rows stored more than once and the clicks they add."""
    return report.repeated_clean_rows(tables.clean_history(spark, folder))


def watched_publishers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily clicks of the ids on each analyst list, matched as exact text."""
    return report.watched_publishers_daily(tables.clean_history_table(spark, folder),
                                           tables.watched_publishers(spark, folder))


def approx_distinct_publishers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct publishers per day (HyperLogLog)."""
    return report.approx_distinct_publishers_daily(tables.clean_history_table(spark, folder))


def approx_file_click_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-file counts per day."""
    return report.approx_file_click_quantiles(tables.clean_history_table(spark, folder))


def approx_heavy_publishers(spark: SparkSession, folder: str) -> DataFrame:
    """Publishers with at least 1% of all clicks, from a bounded-memory summary."""
    return report.approx_heavy_publishers(tables.clean_history_table(spark, folder))


# ---- trends -----------------------------------------------------------------


def publisher_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed daily trend, in thousands, of the top-five publishers."""
    return trend.publisher_trend(tables.clean_history_table(spark, folder), k=5, unit=1000)


def smoothed_trend_all_publishers(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed daily series of every publisher, in raw clicks."""
    return trend.smoothed_trend_all_publishers(tables.clean_history_table(spark, folder))


def watched_publishers_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed daily trend, in thousands, of the 'weekly_review' list."""
    return trend.watched_publishers_trend(tables.clean_history_table(spark, folder),
                                          tables.watched_publishers(spark, folder), "weekly_review")


def publisher_series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days without clicks inside each top-five publisher's series."""
    return trend.publisher_series_gaps(tables.clean_history_table(spark, folder), k=5)


def publisher_click_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day click forecast of each top-five publisher from its smoothed trend."""
    return trend.publisher_click_forecast(tables.clean_history_table(spark, folder), k=5, horizon=7)


# ---- landing lines ----------------------------------------------------------


def file_name_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each landing object's time, minute label and day, from its name."""
    return landing.file_name_times(tables.landing_lines(spark, folder))


def undated_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing objects whose names carry no usable time, with their clicks."""
    return landing.undated_files(tables.landing_lines(spark, folder))


def malformed_lines_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed and blank lines per landing object."""
    return landing.malformed_lines_per_file(tables.landing_lines(spark, folder))


def clean_rows_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table's rows computed straight from the landing lines table."""
    return landing.clean_rows_from_lines(tables.landing_lines(spark, folder))


def normalize_publisher_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw publisher id seen, with its clean id and clicks."""
    return landing.normalize_publisher_ids(tables.landing_lines(spark, folder))


def hourly_publisher_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per clean publisher id and hour of file time."""
    return landing.hourly_publisher_clicks(tables.landing_lines(spark, folder))


def id_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and distinct clean ids per day and cleaning outcome."""
    return landing.id_quality_summary(tables.landing_lines(spark, folder))


def country_daily_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per day and country under the folder's clash rule."""
    return landing.country_daily_clicks(tables.landing_lines(spark, folder))


def late_records_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per file day, records more than an hour older than their file."""
    return landing.late_records_per_day(tables.landing_lines(spark, folder))


def repeated_click_records(spark: SparkSession, folder: str) -> DataFrame:
    """Click ids seen on two or more lines, with copies and objects."""
    return landing.repeated_click_records(tables.landing_lines(spark, folder))


def inferred_field_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every JSON field path of the landing records with its kinds and counts."""
    return landing.inferred_field_catalog(tables.landing_lines(spark, folder))


def flatten_click_structs(spark: SparkSession, folder: str) -> DataFrame:
    """Each click line as one flat row, clashing names resolved per folder."""
    return landing.flatten_click_structs(tables.landing_lines(spark, folder))


def folder_column_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Per folder and field name, the place its flat column comes from."""
    return landing.folder_column_resolution(tables.landing_lines(spark, folder))


def publisher_cost_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and click cost per clean publisher id and day."""
    return landing.publisher_cost_daily(tables.landing_lines(spark, folder))


def device_mix_per_publisher(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per clean publisher id and device (case folded)."""
    return landing.device_mix_per_publisher(tables.landing_lines(spark, folder))


def country_mismatch_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, records whose IP and query countries differ."""
    return landing.country_mismatch_daily(tables.landing_lines(spark, folder))


def sampled_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily clicks estimated from a seeded 10% sample of the lines."""
    return landing.sampled_daily_totals(tables.landing_lines(spark, folder), fraction=0.1)


def campaign_daily_bill(spark: SparkSession, folder: str) -> DataFrame:
    """What each campaign owes per day in June, every click billed once."""
    return single_clicks.campaign_daily_bill(tables.june_lines(spark, folder))


def session_click_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """June sessions with ten or more clicks of one publisher and day within a minute."""
    return single_clicks.session_click_bursts(tables.june_lines(spark, folder), min_clicks=10, seconds=60)


# ---- object listing ---------------------------------------------------------


def file_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How late each landing object arrived after the time in its name."""
    return listing.file_arrival_lag(tables.landing_files(spark, folder))


def landing_folder_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Per leaf folder, objects, empty objects and current bytes."""
    return listing.landing_folder_discovery(tables.landing_files(spark, folder))


def landing_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing object's listed size against the bytes that landed."""
    return listing.landing_delivery_audit(tables.landing_lines(spark, folder), tables.landing_files(spark, folder))


def landing_object_catalog(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Upsert the listing into a catalog table batch by batch, in arrival order.

    The listing is cut into ``batches`` arrival-time ranges (bounds from
    approximate quantiles); each batch is merged into the catalog table in
    place, rewriting only the day partitions it touches.
    """
    rows = tables.landing_files(spark, folder)
    arrival = epoch_micros("arrived_at")
    bounds = rows.select(arrival.alias("t")).approxQuantile("t", [i / batches for i in range(1, batches)], 0.001)
    edges = [None, *sorted(set(bounds)), None]
    path = new_run_dir(spark, "object-catalog")
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (arrival >= F.lit(lo))
        if hi is not None:
            cond = cond & (arrival < F.lit(hi))
        listing.upsert_listing(spark, path, rows.where(cond))
    return listing.read_catalog(spark, path).select(*listing.CATALOG_COLUMNS)


# ---- both months ------------------------------------------------------------


def all_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landing lines of both months."""
    return tables.landing_lines(spark, folder).unionByName(tables.june_lines(spark, folder))


def wide_click_table(spark: SparkSession, folder: str) -> DataFrame:
    """Both months in one table with every field found in the records; its figures per folder and column."""
    out = new_run_dir(spark, "wide-clicks")
    wide_table.write_wide_table(all_lines(spark, folder), out)
    return wide_table.wide_table_figures(spark, out)


def top_publishers_any_range(spark: SparkSession, folder: str) -> DataFrame:
    """The top five publishers of every range of days, from stored running totals."""
    out = new_run_dir(spark, "running-totals")
    day_ranges.write_running_totals(tables.clean_history_table(spark, folder), out)
    return day_ranges.top_in_all_ranges(spark, out, k=5)


def session_reach_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated June sessions per publisher and day, week and month, from stored daily sketches."""
    out = new_run_dir(spark, "session-sketches")
    reach.write_session_sketches(tables.june_lines(spark, folder), out)
    return reach.session_reach(spark, out)


def recover_broken_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """The clicks of both months' broken lines, with all fields that were complete before the break."""
    return recovery.recovered_clicks(all_lines(spark, folder))


def fraud_watch_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Every click line of both months from a publisher on the fraud watch list, from a store searched by publisher."""
    out = new_run_dir(spark, "click-store")
    click_store.write_click_store(all_lines(spark, folder), out)
    return click_store.evidence(spark, out, tables.watched_publishers(spark, folder), "fraud_watch")


def peak_click_rate(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest minute of each day, from the stored click rate of both months."""
    out = new_run_dir(spark, "click-rate")
    click_rate.write_click_rate(all_lines(spark, folder), out)
    return click_rate.daily_peaks(spark, out)


def day_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each day's clicks was known after each day of waiting."""
    return listing.day_completeness(tables.landing_lines(spark, folder), tables.landing_files(spark, folder))
