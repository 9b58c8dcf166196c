"""Daily trends: scaled, Gaussian-smoothed series per publisher, and a short forecast.

Series are the dated daily totals of a publisher, ordered by day and smoothed
by position (missing days are not filled; :func:`publisher_series_gaps` lists
them). Undated rows are left out of every series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrends.functions.numbers import floor_div
from clicktrends.operators.joins import keep_listed
from clicktrends.operators.smoothing import gaussian_smooth
from clicktrends.plans.report import publisher_daily_totals, top_publishers_report, watched_ids

TREND_COLUMNS = ["publisher_id", "click_date", "clicks_thousands", "smoothed"]


def smoothed_trend(report: DataFrame, unit: int = 1000, sigma: float = 1.0) -> DataFrame:
    """Smooth report rows (publisher, day, total) in units of ``unit`` clicks.

    Values are floored to whole units before smoothing, as on the chart.
    """
    dated = report.where(F.col("click_date").isNotNull() & F.col("total_clicks").isNotNull())
    scaled = dated.select("publisher_id", "click_date",
                          floor_div("total_clicks", unit).alias("clicks_thousands"))
    return gaussian_smooth(scaled, "publisher_id", "click_date", "clicks_thousands",
                           sigma=sigma).select(*TREND_COLUMNS)


def publisher_trend(clean: DataFrame, k: int = 5, unit: int = 1000, sigma: float = 1.0) -> DataFrame:
    """Smoothed daily trend, in thousands, of every publisher in the top-k report."""
    return smoothed_trend(top_publishers_report(clean, k), unit, sigma)


def smoothed_trend_all_publishers(clean: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Smoothed daily series of every publisher, in raw clicks."""
    daily = publisher_daily_totals(clean.where(F.col("click_date").isNotNull()))
    series = daily.select("publisher_id", "click_date", F.col("total_clicks").alias("clicks"))
    return gaussian_smooth(series, "publisher_id", "click_date", "clicks", sigma=sigma).select(
        "publisher_id", "click_date", "clicks", "smoothed")


def watched_publishers_trend(clean: DataFrame, watched: DataFrame, list_name: str = "weekly_review",
                             unit: int = 1000, sigma: float = 1.0) -> DataFrame:
    """Smoothed trend, in thousands, of the ids on one analyst list."""
    ids = watched_ids(watched, list_name).select("publisher_id")
    listed = keep_listed(clean.where(F.col("click_date").isNotNull()), "publisher_id", ids)
    return smoothed_trend(publisher_daily_totals(listed), unit, sigma)


def publisher_series_gaps(clean: DataFrame, k: int = 5) -> DataFrame:
    """Calendar days without clicks inside each top publisher's dated series."""
    report = top_publishers_report(clean, k).where(F.col("click_date").isNotNull())
    days = report.select("publisher_id", "click_date")
    spans = days.groupBy("publisher_id").agg(F.min("click_date").alias("first"),
                                               F.max("click_date").alias("last"))
    calendar = spans.select("publisher_id",
                            F.explode(F.sequence("first", "last")).alias("missing_date"))
    return calendar.join(days.withColumnRenamed("click_date", "missing_date"),
                         ["publisher_id", "missing_date"], "left_anti")


def publisher_click_forecast(clean: DataFrame, k: int = 5, horizon: int = 7,
                             fade_days: float = 14.0, sigma: float = 1.0) -> DataFrame:
    """Forecast daily clicks of the top-k publishers for the next ``horizon`` days.

    Extends the smoothed trend: a least-squares line is fitted to all smoothed
    points of each series (x = calendar days from the series' last day), whose
    weights fall by a factor e every ``fade_days`` days back, and carried
    forward one calendar day at a time from the last observed day, never below
    zero. ``fit_days`` counts the points. A one-point series forecasts its own
    value. All of it is aggregate and window expressions over the daily totals.
    """
    report = top_publishers_report(clean, k).where(F.col("click_date").isNotNull())
    series = report.select("publisher_id", "click_date", F.col("total_clicks").alias("clicks"))
    smooth = gaussian_smooth(series, "publisher_id", "click_date", "clicks", sigma=sigma)
    points = (smooth.withColumn("_last", F.max("click_date").over(Window.partitionBy("publisher_id")))
              .withColumn("_x", F.datediff("click_date", "_last").cast("double"))
              .withColumn("_w", F.exp(F.col("_x") / fade_days)))
    w, x, y = F.col("_w"), F.col("_x"), F.col("smoothed")
    sums = points.groupBy("publisher_id").agg(
        F.max("_last").alias("last_day"), F.count(F.lit(1)).cast("int").alias("fit_days"),
        F.sum(w).alias("w"), F.sum(w * x).alias("wx"), F.sum(w * y).alias("wy"),
        F.sum(w * x * x).alias("wxx"), F.sum(w * x * y).alias("wxy"))
    slope = F.when(F.col("fit_days") > 1, F.try_divide(
        F.col("w") * F.col("wxy") - F.col("wx") * F.col("wy"), F.col("w") * F.col("wxx") - F.col("wx") ** 2))
    fit = (sums.withColumn("slope", F.coalesce(slope, F.lit(0.0)))
           .withColumn("intercept", (F.col("wy") - F.col("slope") * F.col("wx")) / F.col("w")))
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    value = F.col("intercept") + F.col("slope") * F.col("horizon").cast("double")
    return steps.select(
        "publisher_id",
        F.date_add("last_day", F.col("horizon")).alias("forecast_date"),
        F.col("horizon").cast("int").alias("horizon"),
        F.greatest(value, F.lit(0.0)).cast("double").alias("clicks_forecast"),
        "fit_days")
