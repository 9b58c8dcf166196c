"""Fields found in the data, and a table that keeps them all. All records are made up for the tests."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktrends.plans import wide_table
from clicktrends.session import new_run_dir
from clicktrends.sources.inference import folder_fields, merged_types, schema_fields

PLACES = ("top", "ip_geo", "query")


def as_lines(spark, rows):
    return spark.createDataFrame([(f"{folder}/f.json", i, r if isinstance(r, str) else json.dumps(r))
                                  for i, (folder, r) in enumerate(rows)], "file_path string, line_no int, line string")


def plain_walk(rows):
    """Per folder and name: the first place with the field and its non-null values there."""
    places: dict = {}
    for folder, record in rows:
        for place in PLACES:
            inner = record if place == "top" else record.get(place)
            for name, value in (inner.items() if isinstance(inner, dict) else ()):
                if place != "top" or name not in PLACES:
                    places.setdefault((folder, name), {}).setdefault(place, []).append(value)
    first = {key: min(found, key=PLACES.index) for key, found in places.items()}
    return {key: (place, [v for v in places[key][place] if v is not None]) for key, place in first.items()}


def plain_type(values):
    if not values or any(isinstance(v, str | dict | list) for v in values):
        return "STRING"
    if all(isinstance(v, bool) for v in values):
        return "BOOLEAN"
    if any(isinstance(v, bool) for v in values):
        return "STRING"
    return "BIGINT" if all(isinstance(v, int) and -2**63 <= v < 2**63 for v in values) else "DOUBLE"


VALUES = st.one_of(st.none(), st.booleans(), st.integers(-5, 5), st.just(2**63), st.floats(-2, 2).map(lambda x: round(x, 3)),
                   st.text("a1é ,:<>", max_size=4), st.just({"x": [1, "y"]}))
NAMES = st.sampled_from(["id", "ID", "n", "a b", "x:y", "it's", "tick`", "<q>, r: s"])
FIELDS = st.dictionaries(NAMES, VALUES, max_size=4)
RECORDS = st.tuples(FIELDS, st.one_of(FIELDS, st.none(), st.just("odd")), FIELDS).map(lambda r: {**r[0], "ip_geo": r[1], "query": r[2]})


@settings(max_examples=12, deadline=None)
@given(rows=st.lists(st.tuples(st.sampled_from(["5/20/10", "6/20/10"]), RECORDS), min_size=1, max_size=12))
def test_schema_equals_a_plain_walk(spark, rows):
    fields = folder_fields(as_lines(spark, rows))
    want = plain_walk(rows)
    assert {(r["folder"], r["name"]): r["place"] for r in fields.collect()} == {k: place for k, (place, _) in want.items()}
    types = {name: plain_type([v for (_, n), (_, vs) in want.items() if n == name for v in vs]) for _, name in want}
    assert merged_types(fields) == types


def test_every_field_becomes_a_typed_column(spark):
    rows = [("5/20/10", {"click_id": 1, "query": {"publisher_id": 417, "Device": "tv"}}),
            ("5/20/10", {"click_id": 2.5, "device": None, "ip_geo": {"publisher_id": 9, "ok": True}}),
            ("5/20/10", "{broken"), ("5/20/10", " "), ("5/20/10", '{"click_id": 1} {}'),
            ("6/20/10", {"publisher_id": "va-417", "device": "", "query": {"_line_no": "x", 'a"\'b': 5}})]
    out = new_run_dir(spark, "wide")
    wide_table.write_wide_table(as_lines(spark, rows), out)
    table = spark.read.parquet(out)
    names = {f.metadata["field"]: f for f in table.schema.fields if f.metadata}
    assert {n: f.dataType.simpleString() for n, f in names.items()} == {
        "click_id": "double", "publisher_id": "string", "Device": "string", "device": "string", "ok": "boolean",
        "_line_no": "string", 'a"\'b': "bigint"}
    got = {r["_line_no"]: {field: r[f.name] for field, f in names.items() if r[f.name] is not None} for r in table.collect()}
    assert got == {0: {"click_id": 1.0, "Device": "tv"}, 1: {"click_id": 2.5, "publisher_id": "9", "ok": True}, 2: {}, 4: {},
                   5: {"publisher_id": "va-417", "device": "", "_line_no": "x", 'a"\'b': 5}}
    figures = {tuple(r) for r in wide_table.wide_table_figures(spark, out).collect()}
    assert len(figures) == 14
    assert {("5/20/10", "click_id", "DOUBLE", 4, 2, 2), ("6/20/10", "ok", "BOOLEAN", 1, 0, 0)} <= figures


def test_lines_without_any_record(spark):
    for rows in ([], [("5/20/10", "{broken")]):
        out = new_run_dir(spark, "wide")
        wide_table.write_wide_table(as_lines(spark, rows), out)
        assert spark.read.parquet(out).count() == len(rows)
        assert wide_table.wide_table_figures(spark, out).count() == 0


@pytest.mark.parametrize("schema, fields", [
    ("VOID", []), (None, []), ("OBJECT<>", []),
    ("OBJECT<a: OBJECT<b: ARRAY<BIGINT>, c: DECIMAL(3,1)>, `x, ``y``: <`: STRING>",
     [("a", "OBJECT<b: ARRAY<BIGINT>, c: DECIMAL(3,1)>"), ("x, `y`: <", "STRING")])])
def test_fields_of_a_schema_text(schema, fields):
    assert schema_fields(schema) == fields
