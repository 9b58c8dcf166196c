"""Reports that count every click once, however often its line was sent.

A click is known by its ``click_id``. Where several lines carry the same id,
the line with the least file path, then the least line number, stands for the
click, so neither the order in which files are read nor a second delivery
changes a result. Copies are reduced by an aggregate with map-side combine; no
id's lines are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrends.functions.files import day_of, epoch_micros, file_name_of, file_time, folder_of
from clicktrends.functions.ids import clean_publisher_id, cut_long_id
from clicktrends.operators.schema import place_values, resolve_places
from clicktrends.plans.landing import folder_places, in_all_places, record_time
from clicktrends.sources.records import PLACES, parse_lines, variant_text


def once_per_click(sent: DataFrame) -> DataFrame:
    """The first line of every ``click_id``, with ``sent``: how many lines carry it."""
    others = [c for c in sent.columns if c not in ("click_id", "file_path", "line_no")]
    first = F.min(F.struct("file_path", "line_no", *others)).alias("first")
    return sent.groupBy("click_id").agg(first, F.count(F.lit(1)).alias("sent")).select("first.*", "sent")


def campaign_daily_bill(lines: DataFrame) -> DataFrame:
    """Per file day and campaign: clicks, their cost, and the lines that only sent them again.

    Lines that are not one JSON object with an integer ``click_id`` do not
    count. Campaign and cost come from the folder's first place that has them
    (top level, ``ip_geo``, ``query``); values that are not integers are NULL,
    and a NULL cost adds nothing.
    """
    fields = {"campaign_id": PLACES, "cost_micros": PLACES}
    recs = parse_lines(lines, schema=in_all_places(dict.fromkeys(fields, "BIGINT"), "click_id BIGINT, "), lineage=False)
    sent = recs.where(F.col("click_id").isNotNull()).select(
        "click_id", "file_path", "line_no", *place_values(fields, lambda value: value))
    once = once_per_click(sent).withColumn("folder", folder_of("file_path"))
    billed = resolve_places(once, folder_places(lines, list(fields)), "folder", fields)
    return (billed.groupBy(day_of(file_time(file_name_of("file_path"))).alias("click_date"), "campaign_id")
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.coalesce(F.sum("cost_micros"), F.lit(0)).cast("bigint").alias("cost_micros"),
                 F.sum(F.col("sent") - 1).cast("bigint").alias("resent_lines")))


def session_click_bursts(lines: DataFrame, min_clicks: int = 10, seconds: int = 60) -> DataFrame:
    """Sessions with at least ``min_clicks`` clicks of one publisher and day within ``seconds``.

    Sessions are compared as exact text. Clicks of the same instant are counted
    first. Time is then cut into slices as long as the window: a window that
    starts in one slice ends in it or in the next, so each slice is searched with
    its successor, and a very busy session is spread over many tasks.
    """
    ids = {"publisher_id": PLACES}
    recs = parse_lines(lines, schema=in_all_places({"publisher_id": "VARIANT"}, "click_id BIGINT, session VARIANT, ts STRING, "),
                       lineage=False)
    is_text = F.schema_of_variant("session") == "STRING"
    sent = (recs.select("click_id", "file_path", "line_no", F.when(is_text, variant_text("session")).alias("session"),
                        record_time("ts").alias("ts"), *place_values(ids, lambda value: cut_long_id(variant_text(value))))
            .where(F.col("click_id").isNotNull() & F.col("session").isNotNull() & F.col("ts").isNotNull()))
    once = once_per_click(sent).withColumn("folder", folder_of("file_path"))
    placed = resolve_places(once, folder_places(lines, list(ids)), "folder", ids)

    group = ["publisher_id", "click_date", "session"]
    instants = (placed.select(clean_publisher_id("publisher_id").alias("publisher_id"),
                              day_of(file_time(file_name_of("file_path"))).alias("click_date"), "session", "ts")
                .groupBy(*group, "ts").agg(F.count(F.lit(1)).alias("n")))
    length = seconds * 1_000_000
    own = F.floor(F.col("at") / length)
    sliced = (instants.withColumn("at", epoch_micros("ts")).withColumn("own", own)
              .withColumn("slice", F.explode(F.array(F.col("own"), F.col("own") - 1))))
    ahead = Window.partitionBy(*group, "slice").orderBy("at").rangeBetween(0, length)
    starts = sliced.withColumn("in_window", F.sum("n").over(ahead)).where(F.col("slice") == F.col("own"))
    return (starts.groupBy(*group)
            .agg(F.sum("n").cast("bigint").alias("clicks"), F.max("in_window").cast("bigint").alias("peak_clicks"),
                 F.max_by("ts", F.struct("in_window", -F.col("at"))).alias("peak_start"))
            .where(F.col("peak_clicks") >= min_clicks))
