"""The top publishers of any range of days, from running totals stored day by day.

Each stored day holds, for every publisher seen so far, its clicks and clean
rows up to and including that day. A range is the difference of two such days:
its last one and the one before its first. No clean rows are read for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrends.operators.joins import materialize
from clicktrends.operators.ranking import top_k_dense

SO_FAR = "publisher_id STRING, clicks_so_far BIGINT, rows_so_far BIGINT, click_date DATE"


def _days(dated: DataFrame) -> Column:
    """All days of a table, in order, as an array: one value for each day of the calendar."""
    days = [r[0] for r in dated.select("click_date").distinct().orderBy("click_date").collect()]
    return F.array(*map(F.lit, days)).cast("array<date>")


def write_running_totals(clean: DataFrame, path: str) -> None:
    """Store the running totals of a clean table, one partition a day with clicks; undated rows are left out.

    A publisher's total is repeated on the days until its next clicks, so the
    table has a row for each publisher and later day. No publisher has more
    rows to add up than there are days.
    """
    daily = materialize(clean.where(F.col("click_date").isNotNull()).groupBy("publisher_id", "click_date")
                        .agg(F.sum("total_clicks").alias("clicks"), F.count(F.lit(1)).alias("rows")))
    by_day = Window.partitionBy("publisher_id").orderBy("click_date")
    summed = daily.select("publisher_id", "click_date", F.sum("clicks").over(by_day).cast("bigint").alias("clicks_so_far"),
                          F.sum("rows").over(by_day).cast("bigint").alias("rows_so_far"), F.lead("click_date").over(by_day).alias("next"))
    held = F.filter(_days(daily), lambda d: (d >= F.col("click_date")) & (F.col("next").isNull() | (d < F.col("next"))))
    (summed.select("publisher_id", "clicks_so_far", "rows_so_far", F.explode(held).alias("click_date"))
     .repartition("click_date", F.pmod(F.xxhash64("publisher_id"), F.lit(16)))
     .write.partitionBy("click_date").parquet(path))


def _up_to(spark: SparkSession, path: str, day: dt.date) -> DataFrame:
    """The totals up to ``day``: those of the last stored day that is not after it."""
    totals = spark.read.schema(SO_FAR).parquet(path)
    stored = totals.where(F.col("click_date") <= F.lit(day)).agg(F.max("click_date")).first()[0]
    return totals.where(F.col("click_date") == F.lit(stored)).drop("click_date")


def top_in_range(spark: SparkSession, path: str, first_day: dt.date, last_day: dt.date, k: int = 5) -> DataFrame:
    """``publisher_id, total_clicks, rank`` of the k highest distinct totals from ``first_day`` to ``last_day``."""
    before = _up_to(spark, path, first_day - dt.timedelta(days=1)).select(
        F.col("publisher_id").alias("id"), F.col("clicks_so_far").alias("clicks"), F.col("rows_so_far").alias("rows"))
    ends = _up_to(spark, path, last_day).join(before, F.col("publisher_id").eqNullSafe(F.col("id")), "left")
    totals = ends.where(F.col("rows_so_far") > F.coalesce("rows", F.lit(0))).select(
        "publisher_id", (F.col("clicks_so_far") - F.coalesce("clicks", F.lit(0))).alias("total_clicks"))
    return top_k_dense(totals, "total_clicks", k)


def top_in_all_ranges(spark: SparkSession, path: str, k: int = 5) -> DataFrame:
    """:func:`top_in_range` for every pair of stored days: ``first_day, last_day, publisher_id, total_clicks, rank``.

    Each publisher's running totals become one short row; the totals of its
    ranges are then ranked, and every task passes on only its own k best of a range.
    """
    totals = spark.read.schema(SO_FAR).parquet(path)
    state = F.struct("click_date", F.col("clicks_so_far").alias("clicks"), F.col("rows_so_far").alias("rows"))
    series = totals.groupBy("publisher_id").agg(F.array_sort(F.collect_list(state)).alias("seen")).withColumn("days", _days(totals))
    # A publisher is in the store from its first clicks on; before them, its totals are zero.
    late = F.size("days") - F.size("seen")
    starts = series.select("publisher_id", "seen", late.alias("late"), F.posexplode("days").alias("i", "first_day"))
    before = F.get("seen", F.col("i") - F.col("late") - 1)
    ends = starts.withColumn("before", before).select("publisher_id", "first_day", "before", F.explode(
        F.slice("seen", F.greatest(F.col("i") - F.col("late"), F.lit(0)) + 1, F.size("seen"))).alias("last"))
    ranges = ends.where(F.col("last.rows") > F.coalesce("before.rows", F.lit(0))).select(
        "first_day", F.col("last.click_date").alias("last_day"), "publisher_id",
        (F.col("last.clicks") - F.coalesce("before.clicks", F.lit(0))).alias("total_clicks"))
    return top_k_dense(ranges, "total_clicks", k, partition_by=["first_day", "last_day"])
