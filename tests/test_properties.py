"""Property tests: the id rule against a plain statement of it, over generated ids."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from clicktrends.functions.ids import clean_publisher_id

# Pieces ids are made of, including look-alike and non-ASCII digits.
PIECES = ["va-", "VA-", "Va-", "vа-", "1", "2", "9", "٣", "x", " ", "-promo", "partner-", ""]


def rule(raw):
    if raw is None:
        return "null"
    if len(raw) > 6:
        m = re.match(r"(va-[0-9]{3}|VA-[0-9]{3})", raw)
        return m.group(1) if m else ""
    return raw


ids = st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=8).map("".join), st.text(max_size=12))


@settings(max_examples=25, deadline=None)
@given(st.lists(ids, min_size=1, max_size=60))
def test_clean_id_follows_the_rule(spark, raws):
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    got = [r[0] for r in df.select(clean_publisher_id("raw")).collect()]
    assert got == [rule(r) for r in raws]
    again = [r[0] for r in df.select(clean_publisher_id(clean_publisher_id("raw"))).collect()]
    assert again == got


def time_rule(name):
    import datetime as dt
    m = re.search(r"(\d{4})-(\d{2})-(\d{2})-(\d{2})-(\d{2})-\d{2}", name, flags=re.ASCII)
    if not m:
        return None
    y, mo, d, h, mi = (int(g) for g in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi)
    except ValueError:
        return None


two = st.integers(0, 99).map(lambda n: f"{n:02d}")
stamp = st.tuples(st.integers(1990, 2030).map(str), two, two, two, two, two).map("-".join)
names = st.tuples(st.sampled_from(["clicks-p", "x", "a-2024-05-19_", ""]), stamp,
                  st.sampled_from([".json", "-retry.json", "", "-7.json"])).map("".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(names, st.text(max_size=30)), min_size=1, max_size=50))
def test_file_time_follows_the_rule(spark, raws):
    from clicktrends.functions.files import file_time
    df = spark.createDataFrame([(r,) for r in raws], "n string")
    got = [r[0] for r in df.select(file_time("n")).collect()]
    assert got == [time_rule(r) for r in raws]
