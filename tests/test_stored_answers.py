"""Answers from stored summaries against the rows they sum up."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from clicktrends import runners
from clicktrends.plans import day_ranges, sql
from clicktrends.session import new_run_dir
from tests.helpers import duck_rows


def test_a_range_is_answered_from_two_stored_days(spark, sf001):
    out = new_run_dir(spark, "totals")
    day_ranges.write_running_totals(runners.clean_table_scan(spark, sf001), out)
    every = day_ranges.top_in_all_ranges(spark, out).collect()
    for first, last in ((3, 3), (1, 30), (9, 17)):
        first, last = dt.date(2024, 4, first), dt.date(2024, 4, last)
        got = day_ranges.top_in_range(spark, out, first, last)
        assert sorted(map(tuple, got.collect())) == sorted(tuple(r)[2:] for r in every if (r.first_day, r.last_day) == (first, last))
    assert day_ranges.top_in_range(spark, out, dt.date(2020, 1, 1), dt.date(2020, 2, 1)).count() == 0


def test_ranges_with_gaps_and_publishers_without_clicks(spark):
    # Made-up counts: b is listed with no clicks on the 3rd, and nobody has clicks on the 2nd.
    rows = [("a", 5, 1), ("b", 2, 1), ("b", 0, 3), (None, 4, 4), ("a", 1, None)]
    clean = spark.createDataFrame([(p, n, d and dt.date(2024, 5, d)) for p, n, d in rows], "publisher_id string, total_clicks long, click_date date")
    out = new_run_dir(spark, "totals")
    day_ranges.write_running_totals(clean, out)
    got = {(r.first_day.day, r.last_day.day, r.publisher_id): (r.total_clicks, r.rank) for r in day_ranges.top_in_all_ranges(spark, out, k=2).collect()}
    assert got == {(1, 1, "a"): (5, 1), (1, 1, "b"): (2, 2), (1, 3, "a"): (5, 1), (1, 3, "b"): (2, 2), (1, 4, "a"): (5, 1),
                   (1, 4, None): (4, 2), (3, 3, "b"): (0, 1), (3, 4, None): (4, 1), (3, 4, "b"): (0, 2), (4, 4, None): (4, 1)}
    assert {tuple(r) for r in day_ranges.top_in_range(spark, out, dt.date(2024, 5, 2), dt.date(2024, 5, 4)).collect()} == {(None, 4, 1), ("b", 0, 2)}


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_reach_is_close_to_the_exact_count(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = {tuple(r)[:3]: r.sessions_est for r in runners.session_reach_by_period(spark, folder).collect()}
    exact = {tuple(r[:3]): r[3] for r in duck_rows(folder, sql.load("exact_session_reach"))[1]}
    assert set(got) == set(exact)
    assert all(abs(got[key] - n) <= 0.05 * n for key, n in exact.items())
