"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("landing_lines", "june_lines", "landing_files", "clean_history", "watched_publishers")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _split(row):
    """Exact part (everything but floats) and the float part of a row."""
    exact, floats = [], []
    for v in row:
        v = _norm(v)
        if isinstance(v, float):
            exact.append("<float>")
            floats.append(v)
        else:
            exact.append(v)
    return tuple(exact), tuple(floats)


def _close(a, b, rel: float, abs_: float) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x is None or y is None:
            if x is not y:
                return False
        elif math.isnan(x) or math.isnan(y):
            if not (math.isnan(x) and math.isnan(y)):
                return False
        elif not math.isclose(x, y, rel_tol=rel, abs_tol=abs_):
            return False
    return True


def assert_same_rows(actual, expected, ordered: bool = False, rel: float = 1e-9, abs_: float = 1e-6) -> None:
    """Rows equal as multisets (or in order); floats compared with a tolerance."""
    a = [_split(tuple(r)) for r in actual]
    e = [_split(tuple(r)) for r in expected]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if ordered:
        for i, (x, y) in enumerate(zip(a, e)):
            assert x[0] == y[0] and _close(x[1], y[1], rel, abs_), f"row {i}: {x} != {y}"
        return
    ca = Counter(x[0] for x in a)
    ce = Counter(x[0] for x in e)
    missing, extra = ce - ca, ca - ce
    assert not missing and not extra, (
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}")
    groups: dict = {}
    for key, fl in a:
        groups.setdefault(key, [[], []])[0].append(fl)
    for key, fl in e:
        groups[key][1].append(fl)
    for key, (xs, ys) in groups.items():
        xs.sort(key=lambda t: tuple(float("-inf") if v is None else v for v in t))
        ys.sort(key=lambda t: tuple(float("-inf") if v is None else v for v in t))
        for x, y in zip(xs, ys):
            assert _close(x, y, rel, abs_), f"{key}: {x} != {y}"
