"""The smoothed click rate of all publishers together, minute by minute."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrends.functions.files import day_of, epoch_micros
from clicktrends.operators.smoothing import smooth_sparse
from clicktrends.plans.landing import record_time
from clicktrends.plans.single_clicks import once_per_click
from clicktrends.sources.records import narrow_schema, parse_lines

RECORD_TIME = narrow_schema(["click_id", "ts"])
MINUTE = 60_000_000
EPOCH = dt.datetime(1970, 1, 1)


def write_click_rate(lines: DataFrame, path: str, sigma: float = 1.0) -> None:
    """Store ``minute, clicks, rate`` for every minute with a rate above zero.

    Every click counts once, at its own time stamp (UTC), whatever its file's time.
    """
    recs = parse_lines(lines, schema=RECORD_TIME, lineage=False)
    timed = recs.select("click_id", "file_path", "line_no", record_time("ts").alias("ts")).where(
        F.col("click_id").isNotNull() & F.col("ts").isNotNull())
    minutes = (once_per_click(timed).groupBy(F.floor(epoch_micros("ts") / MINUTE).alias("at"))
               .agg(F.count(F.lit(1)).alias("clicks")))
    start = F.lit(EPOCH).cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("at").cast("int"))
    (smooth_sparse(minutes, "at", "clicks", sigma, out="rate")
     .select(start.alias("minute"), F.col("clicks").cast("bigint").alias("clicks"), "rate").write.parquet(path))


def daily_peaks(spark: SparkSession, path: str) -> DataFrame:
    """Per day with clicks: their number, the greatest rate, and the first minute that has it (to six decimals)."""
    minutes = spark.read.parquet(path)
    first = F.max_by("minute", F.struct(F.round("rate", 6), -epoch_micros("minute")))
    return minutes.groupBy(day_of("minute").alias("click_date")).agg(
        F.sum("clicks").cast("bigint").alias("clicks"), F.max("rate").alias("peak_rate"), first.alias("peak_minute")).where("clicks > 0")
