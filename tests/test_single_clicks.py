"""Click reports on a few rows worked out by hand. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from clicktrends.plans import landing, listing, single_clicks

DAY = "click_log/2024/06/20/10"


def lines_of(spark, *rows):
    return spark.createDataFrame([(path, no, line if isinstance(line, str) else json.dumps(line)) for path, no, line in rows],
                                 "file_path string, line_no int, line string")


def test_every_field_follows_the_place_rule_of_its_folder(spark):
    lines = lines_of(
        spark, (f"{DAY}/a.json", 1, {"device": None, "query": {"device": "tv", "keyword": "x"}}),
        (f"{DAY}/a.json", 2, {"device": "phone", "ip_geo": {"keyword": "y"}}),
        ("click_log/2024/07/20/10/b.json", 1, {"query": {"device": "tv", "keyword": "x"}}),
        ("click_log/2024/07/20/10/b.json", 2, "{broken"))
    flat = {(r.file_path[-6:], r.line_no): (r.device, r.keyword) for r in landing.flatten_click_structs(lines).collect()}
    assert flat == {("a.json", 1): (None, None), ("a.json", 2): ("phone", "y"),
                    ("b.json", 1): ("tv", "x"), ("b.json", 2): (None, None)}


def test_bill_counts_a_click_sent_three_times_once(spark):
    first, again = f"{DAY}/a-2024-06-20-10-00-00.json", f"{DAY}/b-2024-06-21-10-00-00.json"
    click = {"click_id": 1, "cost_micros": 50, "query": {"campaign_id": 7}}
    lines = lines_of(spark, (again, 1, click), (first, 3, click), (first, 2, click | {"cost_micros": 40}),
                     (first, 4, {"click_id": 2, "cost_micros": 1.0, "query": {"campaign_id": "7"}}),
                     (first, 5, {"click_id": "3", "cost_micros": 9}), (first, 6, '{"click_id": 4} {"click_id": 5}'))
    bill = {tuple(r) for r in single_clicks.campaign_daily_bill(lines).collect()}
    assert bill == {(dt.date(2024, 6, 20), 7, 1, 40, 2), (dt.date(2024, 6, 20), None, 1, 0, 0)}


def test_burst_windows_cross_slices_and_include_both_ends(spark):
    def clicks(session, seconds, start_id):
        return [(f"{DAY}/a-2024-06-20-10-00-00.json", start_id + i,
                 {"click_id": start_id + i, "session": session, "query": {"publisher_id": "va-101"},
                  "ts": f"2024-06-20T10:{s // 60:02d}:{s % 60:02d}.000Z"}) for i, s in enumerate(seconds)]

    lines = lines_of(spark, *clicks("busy", [50, 50, 70, 110, 111], 1), *clicks("calm", [0, 61, 122, 183], 100),
                     *clicks(17, [1, 1, 1, 1], 200))
    bursts = [tuple(r) for r in single_clicks.session_click_bursts(lines, min_clicks=3, seconds=60).collect()]
    assert bursts == [("va-101", dt.date(2024, 6, 20), "busy", 5, 4, dt.datetime(2024, 6, 20, 10, 0, 50))]


def test_audit_tells_every_status_apart(spark):
    at = dt.datetime(2024, 6, 20)
    listed = spark.createDataFrame(
        [("ok", at, 99, "a"), ("ok", at, 3, "b"), ("gone", at, 5, "a"), ("none", at, 0, "a"), ("cut", at, 9, "a")],
        "file_path string, arrived_at timestamp_ntz, size_bytes bigint, etag string")
    lines = lines_of(spark, ("ok", 1, "é"), ("cut", 1, ""), ("new", 1, "x"))
    got = {r.file_path: (r.listed_bytes, r.landed_bytes, r.status) for r in listing.landing_delivery_audit(lines, listed).collect()}
    assert got == {"ok": (3, 3, "complete"), "gone": (5, 0, "missing"), "none": (0, 0, "empty"),
                   "cut": (9, 1, "different"), "new": (None, 2, "unlisted")}
