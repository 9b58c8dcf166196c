"""Column functions: file times, publisher ids, floor division."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clicktrends.functions import (
    clean_publisher_id,
    epoch_micros,
    hours_between,
    day_of,
    file_name_of,
    file_time,
    floor_div,
    hour_of,
    id_outcome,
    minute_label,
    parse_minute_label,
    relative_to,
    source_dir_of,
)
from clicktrends.functions.files import folder_of

FILE_TIMES = [
    ("a-2024-05-20-10-15-42.json", dt.datetime(2024, 5, 20, 10, 15)),
    ("b-2024-05-20-23-59-59.json", dt.datetime(2024, 5, 20, 23, 59)),
    ("c-2024-05-20-10-15-99.json", dt.datetime(2024, 5, 20, 10, 15)),
    ("d-2024-06-01-00-00-05.json", dt.datetime(2024, 6, 1, 0, 0)),
    ("e-2024-05-19_2024-05-20-10-15-42.json", dt.datetime(2024, 5, 20, 10, 15)),
    ("f-2024-05-32-10-00-00.json", None),
    ("g-2024-13-01-10-00-00.json", None),
    ("h-2024-05-20-24-00-00.json", None),
    ("i-2024-05-20.json", None),
    ("j-2024-05-16-13-18.json", None),
    ("undated.json", None),
    ("clicks-paaaaju-2024-05-05-12-20-99-retry.json", dt.datetime(2024, 5, 5, 12, 20)),
]


@pytest.mark.parametrize("name,expected", FILE_TIMES)
def test_file_time_from_name(spark, name, expected):
    row = spark.createDataFrame([(name,)], "n string").select(
        file_time("n").alias("ts"), minute_label(file_time("n")).alias("label"),
        day_of(file_time("n")).alias("day")).first()
    assert row.ts == expected
    assert row.label == (expected.strftime("%Y-%m-%d %H:%M") if expected else None)
    assert row.day == (expected.date() if expected else None)


IDS = [
    ("va-123", "va-123", "kept"), ("VA-123", "VA-123", "kept"), ("abc", "abc", "kept"),
    ("va-123-extra", "va-123", "cut"), ("VA-1234", "VA-123", "cut"), ("Va-123x", "", "emptied"),
    ("va-12x9", "", "emptied"), (" va-123", "", "emptied"), ("partner-9", "", "emptied"),
    ("", "", "kept"), (None, "null", "filled"), ("417", "417", "kept"),
    ("vа-123", "vа-123", "kept"), ("vа-1234", "", "emptied"), ("va-٣٤٥x", "", "emptied"),
]


@pytest.mark.parametrize("raw,clean,outcome", IDS)
def test_clean_publisher_id(spark, raw, clean, outcome):
    df = spark.createDataFrame([(raw,)], "raw string")
    row = df.select(clean_publisher_id("raw").alias("c"),
                    id_outcome("raw", clean_publisher_id("raw")).alias("o"),
                    clean_publisher_id(clean_publisher_id("raw")).alias("twice")).first()
    assert (row.c, row.o) == (clean, outcome)
    assert row.twice == row.c


def test_paths(spark):
    df = spark.createDataFrame([("click_log/2024/05/20/10/a b.json",), ("x.json",)], "p string")
    rows = df.select(file_name_of("p"), source_dir_of("p")).collect()
    assert [tuple(r) for r in rows] == [("a b.json", "20/10"), ("x.json", "")]


def test_minute_label_round_trip_and_hour(spark):
    df = spark.createDataFrame([("2024-05-20 10:15",), ("null",), ("2024-05-20 10:15:00",)], "s string")
    rows = df.select(parse_minute_label("s").alias("t")).select("t", hour_of("t").alias("h")).collect()
    assert rows[0].t == dt.datetime(2024, 5, 20, 10, 15) and rows[0].h == dt.datetime(2024, 5, 20, 10)
    assert rows[1].t is None and rows[2].t is None


def test_floor_div(spark):
    df = spark.createDataFrame([(999,), (1000,), (1999,), (-1,), (None,)], "v bigint")
    assert [r[0] for r in df.select(floor_div("v", 1000)).collect()] == [0, 1, 1, -1, None]
    with pytest.raises(ValueError):
        floor_div(F.col("v"), 0)


def test_time_differences_ignore_the_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 1, 30), dt.datetime(2024, 3, 10, 3, 30, 0, 250000))],
                               "a timestamp_ntz, b timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = df.select(hours_between("a", "b").alias("h"), epoch_micros("a").alias("e")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.h == pytest.approx(2.0 + 0.25 / 3600)
    assert row.e == int((dt.datetime(2024, 3, 10, 1, 30) - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000


@pytest.mark.parametrize("path, root, expected", [
    ("s3a://bucket/2024/05/a.json", "s3a://bucket", "2024/05/a.json"),
    ("s3a://bucket/2024/05/a.json", "s3a://bucket/2024/", "05/a.json"),
    ("file:///data/in/data/in/a.json", "/data/in", "data/in/a.json"),
])
def test_paths_are_relative_to_any_kind_of_root(spark, path, root, expected):
    df = spark.createDataFrame([(path,)], "p string")
    assert df.select(relative_to("p", root)).first()[0] == expected


def test_folder_of_cuts_at_the_last_slash_without_a_pattern(spark):
    paths = ["a/b/c.json", "c.json", "/c.json", "a//c", "a/b/", "", None, "é/ü/ö.json", "a/b\n/c\n"]
    df = spark.createDataFrame([(p,) for p in paths], "path string").select("path", folder_of("path").alias("folder"))
    assert [r.folder for r in df.collect()] == ["a/b", "", "", "a/", "a/b", "", None, "é/ü", "a/b\n"]
    assert "regexp" not in df._jdf.queryExecution().optimizedPlan().toString()
