"""Queries without reference SQL, checked against brute force over the same tables."""

from __future__ import annotations

import collections
import json

import duckdb
import numpy as np
import pytest

from clicktrends import runners
from clicktrends.operators.smoothing import gaussian_weights
from tests.helpers import duck_rows

DAY = "CAST(date AS DATE)"


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_approx_distinct_publishers_within_five_percent(spark, request, tables):
    sf001 = request.getfixturevalue(tables)
    got = {r.click_date: r.publishers_est for r in runners.approx_distinct_publishers_daily(spark, sf001).collect()}
    _, exact = duck_rows(sf001, f"SELECT {DAY}, count(DISTINCT publisher_id) FROM clean_history GROUP BY 1")
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_approx_quantiles_rank_bounds(spark, request, tables):
    sf001 = request.getfixturevalue(tables)
    got = {r.click_date: r for r in runners.approx_file_click_quantiles(spark, sf001).collect()}
    _, values = duck_rows(sf001, f"SELECT {DAY}, list(total_clicks) FROM clean_history GROUP BY 1")
    for day, vals in values:
        vals = sorted(vals)
        n = len(vals)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got[day][name]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (day, name)
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_approx_heavy_publishers_bounds(spark, request, tables):
    sf001 = request.getfixturevalue(tables)
    got = {r.publisher_id: r.clicks_est for r in runners.approx_heavy_publishers(spark, sf001).collect()}
    _, exact = duck_rows(sf001, "SELECT publisher_id, sum(total_clicks) FROM clean_history GROUP BY 1")
    total = sum(c for _, c in exact)
    for pid, c in exact:
        if c >= 0.01 * total:
            assert pid in got
        if c < 0.005 * total:
            assert pid not in got
        if pid in got:
            assert abs(got[pid] - c) <= 0.001 * total


def test_sampled_daily_totals_is_repeatable_and_close(spark):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    first = {r.click_date: r.clicks_est for r in runners.sampled_daily_totals(spark, folder).collect()}
    again = {r.click_date: r.clicks_est for r in runners.sampled_daily_totals(spark, folder).collect()}
    assert first == again
    _, exact = duck_rows(folder, """
        SELECT CAST(try_strptime(NULLIF(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1),
               '([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})-[0-9]{2}', 1), ''), '%Y-%m-%d-%H-%M') AS DATE), count(*)
        FROM landing_lines WHERE NOT regexp_matches(line, '^[ \\t\\r\\n]*$') GROUP BY 1""")
    total = sum(n for _, n in exact)
    assert abs(sum(first.values()) - total) <= 0.05 * total
    for day, n in exact:
        if n >= 10_000:
            assert abs(first[day] - n) <= 0.1 * n


def _kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "decimal"
    if isinstance(v, str):
        return "text"
    if isinstance(v, dict):
        return "object"
    return "array"


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_field_catalog_matches_python_json(spark, request, tables):
    sf001 = request.getfixturevalue(tables)
    got = {(r.field_path, r.kind): r.records for r in runners.inferred_field_catalog(spark, sf001).collect()}
    lines = duckdb.sql(f"SELECT line FROM read_parquet('{sf001}/landing_lines.parquet')").fetchall()
    want: collections.Counter = collections.Counter()

    def walk(obj, prefix):
        for k, v in obj.items():
            want[(prefix + k, _kind(v))] += 1
            if isinstance(v, dict):
                walk(v, prefix + k + ".")

    for (line,) in lines:
        if not line.rstrip(" \t\r\n").endswith("}"):
            continue
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        if isinstance(obj, dict):
            walk(obj, "")
    assert got == dict(want)


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_forecast_extends_the_smoothed_trend(spark, request, tables):
    sf001 = request.getfixturevalue(tables)
    out = runners.publisher_click_forecast(spark, sf001).collect()
    _, series = duck_rows(sf001, f"""
        WITH t AS (SELECT publisher_id, sum(total_clicks) AS total FROM clean_history GROUP BY 1),
        w AS (SELECT publisher_id FROM (SELECT publisher_id, dense_rank() OVER (ORDER BY total DESC) AS rk FROM t) WHERE rk <= 5)
        SELECT publisher_id, list({DAY} ORDER BY {DAY}), list(s ORDER BY {DAY}) FROM (
          SELECT publisher_id, date, sum(total_clicks) AS s FROM clean_history
          WHERE date IS NOT NULL AND publisher_id IN (SELECT publisher_id FROM w) GROUP BY publisher_id, date) GROUP BY 1""")
    w = np.array(gaussian_weights(1.0))
    got = collections.defaultdict(dict)
    for r in out:
        got[r.publisher_id][r.horizon] = (r.forecast_date, r.clicks_forecast)
    assert set(got) == {p for p, _, _ in series}
    for pid, days, xs in series:
        n = len(xs)
        smooth = [sum(w[j + 4] * xs[min((i + j) % (2 * n), 2 * n - 1 - (i + j) % (2 * n))] for j in range(-4, 5))
                  for i in range(n)]
        x = np.array([(d - days[-1]).days for d in days], dtype=float)
        y = np.array(smooth)
        slope, icpt = (np.polyfit(x, y, 1, w=np.exp(x / 28)) if len(x) > 1 else (0.0, y.mean()))
        for h in range(1, 8):
            day, value = got[pid][h]
            assert (day - days[-1]).days == h
            assert value == pytest.approx(max(0.0, icpt + slope * h), rel=1e-6, abs=1e-6)
