"""Physical plans: one scan, no Python on the hot path, one shuffle where one is enough."""

from __future__ import annotations

import datetime as dt
import os
import re

from clicktrends.operators.smoothing import gaussian_smooth
from clicktrends.plans.ingest import id_place_counts
from clicktrends.plans.report import top_publishers_report
from clicktrends.sources.clean_table import read_clean, write_clean
from clicktrends.sources.records import ID_SCHEMA, scan_click_files
from tests.test_jobs import CLEAN, TREE, new_dir, write_tree

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_first_pass_is_one_text_scan_without_python(spark):
    root = write_tree(TREE)
    plan = plan_of(id_place_counts(scan_click_files(spark, root, schema=ID_SCHEMA), ["file_uri"]))
    assert len(re.findall(r"FileScan text", plan)) == 1
    assert not any(node in plan for node in PYTHON_NODES)
    assert "partial_count" in plan


def test_smoothing_needs_one_shuffle(spark):
    rows = [(f"p{i % 3}", dt.date(2024, 5, 1) + dt.timedelta(days=i), i) for i in range(30)]
    df = spark.createDataFrame(rows, "key string, day date, value bigint")
    plan = plan_of(gaussian_smooth(df, "key", "day", "value"))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert not any(node in plan for node in PYTHON_NODES)


def test_report_reads_only_the_columns_it_uses(spark):
    schema = ("publisher_id string, file_ts timestamp_ntz, file_name string, total_clicks bigint, "
              "source_dir string, click_date date")
    out = new_dir()
    write_clean(spark.createDataFrame(CLEAN, schema), out, mode="overwrite")
    plan = plan_of(top_publishers_report(read_clean(spark, out)))
    for schema_text in re.findall(r"ReadSchema: (struct<[^>]*>)", plan):
        assert "file_name" not in schema_text and "source_dir" not in schema_text
    assert os.path.isdir(out)
