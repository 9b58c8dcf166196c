"""Reports over the clean table: totals, ranks, the top-five daily report.

Inputs are clean-table DataFrames (``publisher_id``, ``file_ts``,
``file_name``, ``total_clicks``, ``source_dir``, ``click_date``). Publisher ids
compare as exact text: case and spaces matter, and 'null' and '' are ordinary
ids. Undated rows (NULL ``click_date``) count toward totals and form their
own day.

The daily totals (publisher x day) are the working set of most reports: they
are computed with map-side partial aggregation, and everything after that
(ranks, winners, the report) runs on that much smaller table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrends.functions.numbers import floor_div
from clicktrends.operators.joins import join_small, keep_listed
from clicktrends.operators.ranking import dense_rank_all, group_totals, keep_keys, top_k_dense
from clicktrends.operators.sketches import approx_distinct_by, approx_quantiles_by, heavy_hitters


def publisher_daily_totals(clean: DataFrame) -> DataFrame:
    """Clicks per publisher and day (the NULL day its own group)."""
    return (clean.groupBy("publisher_id", "click_date")
            .agg(F.sum("total_clicks").cast("bigint").alias("total_clicks")))


def publisher_totals(clean: DataFrame) -> DataFrame:
    """All-time clicks per publisher, undated rows included."""
    return group_totals(clean, "publisher_id", "total_clicks", "total")


def top_publishers_with_ties(clean: DataFrame, k: int = 5) -> DataFrame:
    """Publishers holding the k highest distinct all-time totals, every tie kept."""
    return top_k_dense(publisher_totals(clean), "total", k, "rank").select("publisher_id", "total", "rank")


def top_publishers_report(clean: DataFrame, k: int = 5) -> DataFrame:
    """Daily clicks of the top-k publishers (ties kept), in report order.

    The winners are joined as a semi join; their number is not bounded when
    totals tie, so adaptive execution picks the join strategy from their
    actual size.
    """
    daily = publisher_daily_totals(clean)
    winners = top_k_dense(group_totals(daily, "publisher_id", "total_clicks", "total"), "total", k)
    report = keep_keys(daily, winners.select("publisher_id"), "publisher_id")
    return report.orderBy(F.col("publisher_id").asc_nulls_first(), F.col("click_date").asc_nulls_first())


def report_preview(clean: DataFrame, k: int = 5, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the report, numbered from 1 (what a user is shown)."""
    first = top_publishers_report(clean, k).limit(n)
    order = Window.orderBy(F.col("publisher_id").asc_nulls_first(), F.col("click_date").asc_nulls_first())
    return first.select(F.row_number().over(order).cast("int").alias("pos"), "publisher_id",
                        "click_date", "total_clicks")


def publisher_total_per_row(rows: DataFrame, key: str = "publisher_id",
                            measure: str = "total_clicks") -> DataFrame:
    """Every row with its publisher's all-time total attached (not a running sum).

    The totals table has one row per publisher; it is broadcast after its size
    is checked, so the rows are never shuffled by publisher (a publisher with
    a tenth of all clicks would make one task hold a tenth of the table).
    """
    totals = rows.groupBy(key).agg(F.sum(measure).cast("bigint").alias("publisher_total"))
    return join_small(rows, totals, key, "left")


def publisher_dense_rank(clean: DataFrame) -> DataFrame:
    """Every publisher's total and dense rank (highest first, no gaps)."""
    totals = publisher_totals(clean)
    return dense_rank_all(totals, "total", "rank").select("publisher_id", "total", "rank")


def distinct_publishers(history: DataFrame) -> DataFrame:
    """Distinct ids of a clean table in the older layout, with rows and distinct files."""
    return history.groupBy("publisher_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.countDistinct("path", "actual_file").cast("bigint").alias("files"))


def publisher_day_axis(clean: DataFrame) -> DataFrame:
    """Each publisher's sorted dated days, plus a NULL-publisher row with the overall axis.

    Days per publisher are bounded by the calendar span of the data.
    """
    days = clean.where(F.col("click_date").isNotNull()).select("publisher_id", "click_date").distinct()
    per = days.groupBy("publisher_id").agg(F.array_sort(F.collect_list("click_date")).alias("days"))
    overall = (days.select("click_date").distinct()
               .agg(F.array_sort(F.collect_list("click_date")).alias("days"))
               .select(F.lit(None).cast("string").alias("publisher_id"), "days"))
    return per.unionByName(overall).withColumn("n_days", F.size("days").cast("int"))


def scaled_daily_totals(clean: DataFrame, unit: int = 1000) -> DataFrame:
    """Daily clicks per publisher on dated days, with the total floored to ``unit``s."""
    daily = publisher_daily_totals(clean.where(F.col("click_date").isNotNull()))
    return daily.withColumn("thousands", floor_div("total_clicks", unit))


def top_publishers_per_day(clean: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the publishers holding the k highest distinct daily totals (ties kept)."""
    daily = publisher_daily_totals(clean).withColumnRenamed("total_clicks", "daily")
    ranked = top_k_dense(daily, "daily", k, "day_rank", partition_by=["click_date"])
    return ranked.select("click_date", "publisher_id", "daily", "day_rank")


def daily_distinct_publishers(clean: DataFrame) -> DataFrame:
    """Distinct publishers and clicks per day (NULL day included)."""
    return clean.groupBy("click_date").agg(
        F.countDistinct("publisher_id").cast("bigint").alias("publishers"),
        F.sum("total_clicks").cast("bigint").alias("clicks"))


def clean_partition_summary(history: DataFrame) -> DataFrame:
    """Per day partition of a clean table (older layout): rows, files, publishers, clicks.

    Files and publishers are counted in two narrow scans; counting both in one
    aggregate would multiply every row before the shuffle.
    """
    dated = history.withColumn("click_date", F.to_date("date"))
    files = (dated.groupBy("click_date", "path", "actual_file")
             .agg(F.count(F.lit(1)).alias("rows"), F.sum("total_clicks").alias("clicks"))
             .groupBy("click_date").agg(F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("files"),
                                        F.sum("clicks").cast("bigint").alias("clicks")))
    publishers = (dated.select(F.col("click_date").alias("day"), "publisher_id").distinct()
                  .groupBy("day").agg(F.count(F.lit(1)).alias("publishers")))
    return (files.join(publishers, files["click_date"].eqNullSafe(publishers["day"]))
            .select("click_date", "rows", "files", "publishers", "clicks"))


HISTORY_COLUMNS = ["publisher_id", "file_creation_date", "actual_file", "total_clicks", "path", "date"]


def repeated_clean_rows(history: DataFrame) -> DataFrame:
    """Per leaf folder: rows stored more than once, the clicks they add, and whether all are doubled."""
    copies = history.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (copies.groupBy("path").agg(
                F.count(F.when(F.col("copies") > 1, F.lit(1))).cast("bigint").alias("repeated_rows"),
                F.sum(F.when(F.col("copies") > 1, F.col("total_clicks") * (F.col("copies") - 1))
                      .otherwise(F.lit(0))).cast("bigint").alias("extra_clicks"),
                F.bool_and(F.col("copies") == 2).alias("all_doubled"))
            .where(F.col("repeated_rows") > 0))


def watched_ids(watched: DataFrame, list_name: str | None = None) -> DataFrame:
    """Distinct (list, id) entries of the analysts' lists; NULL ids match nothing."""
    entries = watched.where(F.col("publisher_id").isNotNull())
    if list_name is not None:
        entries = entries.where(F.col("list_name") == F.lit(list_name))
    return entries.select("list_name", "publisher_id").distinct()


def watched_publishers_daily(clean: DataFrame, watched: DataFrame) -> DataFrame:
    """Daily clicks of each listed id, matched as exact text, per list.

    The clean rows are first cut to the listed ids (a literal filter the scan
    can push down, for short lists), then aggregated per id and day, and only
    then joined to the lists (an id may be on several lists).
    """
    ids = watched_ids(watched)
    listed = keep_listed(clean.select("publisher_id", "click_date", "total_clicks"), "publisher_id",
                         ids.select("publisher_id"))
    daily = publisher_daily_totals(listed)
    return (join_small(daily, ids, "publisher_id")
            .select("list_name", "publisher_id", "click_date", "total_clicks"))


def approx_distinct_publishers_daily(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct publishers per day (HyperLogLog++, 1% standard error)."""
    return approx_distinct_by(clean, "click_date", "publisher_id", rsd, "publishers_est")


def approx_file_click_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-file publisher counts per day."""
    q = approx_quantiles_by(clean, "click_date", "total_clicks",
                            {"p50": 0.5, "p90": 0.9, "p99": 0.99}, accuracy)
    return q.select("click_date", *[F.col(c).cast("bigint").alias(c) for c in ("p50", "p90", "p99")])


def approx_heavy_publishers(clean: DataFrame, min_share: float = 0.01, counters: int = 2000) -> DataFrame:
    """Publishers with at least ``min_share`` of all clicks, from a bounded-memory summary."""
    return heavy_hitters(clean, "publisher_id", "total_clicks", min_share, counters, "clicks_est")


def rank_shift(old_clean: DataFrame, new_clean: DataFrame, k: int = 5) -> DataFrame:
    """Dense ranks of two periods side by side, for ids in the top k of either."""
    old = dense_rank_all(publisher_totals(old_clean), "total", "rank").select(
        "publisher_id", F.col("total").alias("old_total"), F.col("rank").alias("old_rank"))
    new = dense_rank_all(publisher_totals(new_clean), "total", "rank").select(
        "publisher_id", F.col("total").alias("new_total"), F.col("rank").alias("new_rank"))
    both = old.join(new, "publisher_id", "full")
    return both.where((F.col("old_rank") <= k) | (F.col("new_rank") <= k)).select(
        "publisher_id", "old_total", "old_rank", "new_total", "new_rank")
