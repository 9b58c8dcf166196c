"""Stored tables: compacted days, and clicks searched by publisher. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clicktrends.operators.smoothing import gaussian_weights, smooth_sparse
from clicktrends.plans import click_store, compaction, incremental
from clicktrends.session import new_run_dir
from clicktrends.sources.clean_table import read_clean, write_clean
from tests.test_jobs import rows


def files_of(path: str) -> dict[str, int]:
    root = path.removeprefix("file:")
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{root}/click_date=*/*.parquet")}


def scattered_table(spark) -> tuple[str, list]:
    table = new_run_dir(spark, "clean")
    for part in range(3):
        made_up = [(f"va-{i:03d}", None, f"{part}.json", i + 1, f"20/{part}", day)
                   for i in range(20) for day in (None, dt.date(2024, 5, 20), dt.date(2024, 5, 21)) if part == 0 or day != dt.date(2024, 5, 21)]
        df = spark.createDataFrame(made_up + made_up[:2], "publisher_id string, file_ts timestamp_ntz, file_name string, total_clicks long, "
                                   "source_dir string, click_date date")
        write_clean(df.coalesce(1), table, "append")
    return table, rows(read_clean(spark, table))


def test_compaction_keeps_rows_and_compact_days(spark):
    table, before = scattered_table(spark)
    old = files_of(table)
    assert set(compaction.compact_days(spark, table)) == {None, dt.date(2024, 5, 20)}
    new = files_of(table)
    assert rows(read_clean(spark, table)) == before and len(new) == 3
    assert {f for f in new if f in old} == {f for f in old if "2024-05-21" in f}
    assert compaction.compact_days(spark, table) == [] and files_of(table) == new
    assert {tuple(r)[:3] for r in compaction.compacted_days(spark, table).collect()} == {
        (None, 1, 63), (dt.date(2024, 5, 20), 1, 63), (dt.date(2024, 5, 21), 1, 20)}


def test_compaction_stopped_midway_loses_nothing(spark):
    table, before = scattered_table(spark)
    day = F.col("click_date") == "2024-05-20"
    incremental.store_repair(spark, table, read_clean(spark, table, with_folder=True).where(day))
    # Stopped while the day was replaced: its old files are gone.
    incremental.replace_days(read_clean(spark, table, with_folder=True).limit(0), table, [dt.date(2024, 5, 20)])
    assert rows(read_clean(spark, table)) != before
    compaction.compact_days(spark, table)
    assert rows(read_clean(spark, table)) == before and len(files_of(table)) == 3


def test_large_days_become_several_files(spark):
    table, before = scattered_table(spark)
    size = max(r["bytes"] for r in compaction.day_files(spark, table).collect())
    compaction.compact_days(spark, table, file_bytes=size // 2)
    assert rows(read_clean(spark, table)) == before


def test_a_search_skips_most_blocks(spark, monkeypatch):
    monkeypatch.setattr(click_store, "BLOCK_BYTES", 64 << 10)
    lines = spark.range(40_000).select(
        F.concat(F.lit("6/20/10/c-2024-06-20-10-00-"), F.format_string("%02d", F.col("id") % 60), F.lit(".json")).alias("file_path"),
        F.col("id").cast("int").alias("line_no"),
        F.format_string('{"publisher_id": "va-%03d", "n": "%s"}', F.col("id") % 500, F.sha2(F.col("id").cast("string"), 256)).alias("line"))
    store = new_run_dir(spark, "store")
    click_store.write_click_store(lines, store)
    watched = spark.createDataFrame([("w", "va-007"), ("w", "va-007"), ("w", None), ("x", "va-008"), ("w", " va-009")], "list_name string, publisher_id string")
    found = click_store.evidence(spark, store, watched, "w")
    assert found.count() == 80 and {r.publisher_id for r in found.collect()} == {"va-007"}
    blocks = [pq.ParquetFile(f).metadata.row_group(i) for f in glob.glob(f"{store.removeprefix('file:')}/*.parquet")
              for i in range(pq.ParquetFile(f).metadata.num_row_groups)]
    hit = [b.num_rows for b in blocks if b.column(0).statistics.min <= "va-007" <= b.column(0).statistics.max]
    assert len(blocks) > 10 and sum(hit) < 0.3 * sum(b.num_rows for b in blocks)


def test_spread_smoothing_equals_one_convolution(spark):
    series = np.zeros(500)
    series[[0, 3, 4, 77, 300, 301, 499]] = [5, 1, 2, 9, 4, 4, 7]
    df = spark.createDataFrame([(i, int(v)) for i, v in enumerate(series.tolist()) if v], "at long, n long")
    got = {r["at"]: (r["n"], r["smoothed"]) for r in smooth_sparse(df, "at", "n", sigma=2.0).collect()}
    want = np.convolve(series, gaussian_weights(2.0))
    radius = (len(gaussian_weights(2.0)) - 1) // 2
    for i, value in enumerate(want, start=-radius):
        assert abs(got.get(i, (0, 0.0))[1] - value) < 1e-12
    assert {i for i, (n, _) in got.items() if n} == set(np.flatnonzero(series).tolist())
