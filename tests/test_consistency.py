"""The same answer whichever way the data arrives: files or lines, any order, any partitioning."""

from __future__ import annotations

import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from clicktrends.plans.ingest import ingest_click_logs
from clicktrends.plans.landing import (
    clean_rows_from_lines,
    malformed_lines_per_file,
    normalize_publisher_ids,
    quarantine_lines,
)
from clicktrends.sources.clean_table import read_clean
from clicktrends.sources.records import read_click_files
from tests.test_jobs import rows


def _smallest(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return folder, spark.read.parquet(f"{folder}/landing_lines.parquet")


def test_results_ignore_row_order_and_partitioning(spark):
    _, lines = _smallest(spark)
    shuffled = lines.repartition(7).orderBy(F.rand(3))
    assert rows(clean_rows_from_lines(lines)) == rows(clean_rows_from_lines(shuffled))
    assert rows(normalize_publisher_ids(lines)) == rows(normalize_publisher_ids(lines.repartition(5, "line")))


def test_file_ingest_equals_lines_table(spark):
    folder, lines = _smallest(spark)
    root = tempfile.mkdtemp(prefix="landing-")
    table = duckdb.sql(f"SELECT file_path, line FROM read_parquet('{folder}/landing_lines.parquet') "
                       "ORDER BY file_path, line_no").fetchall()
    handles: dict[str, list[str]] = {}
    for path, line in table:
        handles.setdefault(path, []).append(line)
    for path, body in handles.items():
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in body))
    out = os.path.join(tempfile.mkdtemp(prefix="out-"), "clean")
    ingest_click_logs(spark, root, out)
    assert rows(read_clean(spark, out)) == rows(clean_rows_from_lines(lines))
    scanned = read_click_files(spark, root).select("file_path").distinct()
    assert rows(scanned) == rows(lines.select("file_path").distinct())


def test_quarantine_agrees_with_malformed_counts(spark):
    _, lines = _smallest(spark)
    quarantined = quarantine_lines(lines)
    per_file = malformed_lines_per_file(lines)
    assert quarantined.count() == (per_file.agg(F.sum("malformed")).first()[0] or 0)
    assert rows(quarantined.select("file_path").distinct()) == rows(
        per_file.where(F.col("malformed") > 0).select("file_path"))
