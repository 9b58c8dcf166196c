"""Reusable operators: smoothing, ranking, schema resolution, sketches, sized joins."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from clicktrends.operators.joins import join_small
from clicktrends.operators.ranking import dense_rank_all, top_k_dense
from clicktrends.operators.sketches import approx_quantiles_by, hash_sample, heavy_hitters
from clicktrends.operators.smoothing import gaussian_smooth, gaussian_weights


def brute_smooth(xs, sigma=1.0):
    w = gaussian_weights(sigma)
    r = (len(w) - 1) // 2
    n = len(xs)
    out = []
    for i in range(n):
        total = 0.0
        for j in range(-r, r + 1):
            q = (i + j) % (2 * n)
            total += w[j + r] * xs[min(q, 2 * n - 1 - q)]
        out.append(total)
    return out


SERIES = [
    ([7], [7.0]),
    ([0, 100], [35.438556, 64.561444]),
    ([1, 2, 3, 4, 5], [1.427041, 2.067822, 3.0, 3.932178, 4.572959]),
    ([120, 340, 90, 800, 410, 15], [186.502558, 239.464569, 341.013469, 459.97658, 369.889639, 178.153185]),
    ([0, 0, 0, 0, 1000, 0, 0, 0, 0],
     [0.133831, 4.431862, 53.991127, 241.971446, 398.943469, 241.971446, 53.991127, 4.431862, 0.133831]),
]


def _series_df(spark, series):
    rows = []
    for k, (xs, _) in enumerate(series):
        day = dt.date(2024, 5, 1)
        for x in xs:
            rows.append((f"p{k}", day, x))
            day += dt.timedelta(days=1 + (x % 3))  # gaps between days do not matter
    return spark.createDataFrame(rows, "key string, day date, value bigint")


def test_gaussian_smooth_known_values(spark):
    out = gaussian_smooth(_series_df(spark, SERIES), "key", "day", "value").orderBy("key", "day").collect()
    got: dict[str, list[float]] = {}
    for r in out:
        got.setdefault(r.key, []).append(r.smoothed)
    for k, (xs, expected) in enumerate(SERIES):
        assert got[f"p{k}"] == pytest.approx(expected, abs=1e-6)
        assert got[f"p{k}"] == pytest.approx(brute_smooth(xs), abs=1e-9)


INTEGER_SERIES = [[7], [35, 64], [1, 2, 3, 3, 4], [186, 239, 341, 459, 369, 178],
                  [0, 4, 53, 241, 398, 241, 53, 4, 0]]


def test_gaussian_smooth_integer_output(spark):
    out = gaussian_smooth(_series_df(spark, SERIES), "key", "day", "value", integer_output=True)
    got: dict[str, list[int]] = {}
    for r in out.orderBy("key", "day").collect():
        got.setdefault(r.key, []).append(r.smoothed)
    assert [got[f"p{k}"] for k in range(len(SERIES))] == INTEGER_SERIES
    constant = spark.createDataFrame([("c", dt.date(2024, 5, d), 1200) for d in range(1, 20)],
                                     "key string, day date, value bigint")
    assert {r.smoothed for r in gaussian_smooth(constant, "key", "day", "value", integer_output=True).collect()} == {1200}


def test_gaussian_smooth_laws(spark):
    rnd = random.Random(7)
    series = [([rnd.randint(0, 5000) for _ in range(n)], None) for n in range(1, 40)]
    series.append(([42] * 17, None))
    out = gaussian_smooth(_series_df(spark, series), "key", "day", "value").orderBy("key", "day").collect()
    got: dict[str, list[float]] = {}
    for r in out:
        got.setdefault(r.key, []).append(r.smoothed)
    for k, (xs, _) in enumerate(series):
        ys = got[f"p{k}"]
        assert len(ys) == len(xs)
        assert ys == pytest.approx(brute_smooth(xs), abs=1e-7)
        assert sum(ys) == pytest.approx(sum(xs), rel=1e-9, abs=1e-6)
    assert got[f"p{len(series) - 1}"] == pytest.approx([42.0] * 17)


TIES = [("a", 100), ("b", 100), ("c", 90), ("d", 80), ("e", 70), ("f", 60), ("g", 60), ("h", 50)]


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame(TIES, "p string, total bigint")
    rows = top_k_dense(df, "total", 5).collect()
    assert sorted((r.p, r.rank) for r in rows) == [
        ("a", 1), ("b", 1), ("c", 2), ("d", 3), ("e", 4), ("f", 5), ("g", 5)]


def test_top_k_plans_a_partial_group_limit(spark):
    df = spark.createDataFrame(TIES, "p string, total bigint")
    plan = top_k_dense(df, "total", 5, partition_by=["p"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_dense_rank_all_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(f"p{i}", rnd.choice([None, *range(40)])) for i in range(500)]
    df = spark.createDataFrame(rows, "p string, total bigint").repartition(7)
    got = {r.p: r.rank for r in dense_rank_all(df, "total").collect()}
    distinct = sorted({t for _, t in rows if t is not None}, reverse=True)
    for p, t in rows:
        assert got[p] == (None if t is None else distinct.index(t) + 1)


def test_quantiles_are_values_with_close_ranks(spark):
    rnd = random.Random(11)
    values = [rnd.randint(1, 5000) for _ in range(3000)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v bigint")
    row = approx_quantiles_by(df, "g", "v", {"p50": 0.5, "p90": 0.9, "p99": 0.99}).first()
    ordered = sorted(values)
    n = len(values)
    for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        v = row[name]
        ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(5)
    rows = [("hot", 100)] * 200 + [("warm", 30)] * 40 + [(f"k{rnd.randint(0, 4000)}", rnd.randint(1, 9)) for _ in range(20000)]
    df = spark.createDataFrame(rows, "k string, w bigint").repartition(6)
    truth: dict[str, int] = {}
    for k, w in rows:
        truth[k] = truth.get(k, 0) + w
    total = sum(truth.values())
    got = {r.k: r.estimate for r in heavy_hitters(df, "k", "w", 0.01, counters=300).collect()}
    for k, c in truth.items():
        if c >= 0.01 * total:
            assert k in got
        if c < 0.005 * total:
            assert k not in got
    bound = total / 301
    for k, est in got.items():
        assert abs(est - truth[k]) <= bound


def test_hash_sample_is_deterministic(spark):
    df = spark.range(20000).withColumn("f", F.lit("x"))
    a = hash_sample(df, ["id", "f"], 0.1, 42)
    b = hash_sample(df.repartition(13), ["id", "f"], 0.1, 42)
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in b.collect())
    assert 1700 < a.count() < 2300
    other = {r.id for r in hash_sample(df, ["id", "f"], 0.1, 43).collect()}
    assert other != {r.id for r in a.collect()}


def test_join_small_broadcasts_only_under_the_limit(spark):
    big = spark.range(1000).withColumn("k", F.col("id") % 10)
    small = spark.range(10).withColumnRenamed("id", "k")
    plan = join_small(big, small, "k")._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        capped = join_small(big, small, "k", max_rows=5)
        assert "BroadcastHashJoin" not in capped._jdf.queryExecution().sparkPlan().toString()
        assert capped.count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_keep_listed_literal_and_join_paths(spark):
    from clicktrends.operators.joins import keep_listed
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), (None, 4), ("", 5)], "k string, v int")
    ids = spark.createDataFrame([("a",), ("",), (None,), ("a",)], "id string")
    short = keep_listed(df, "k", ids)
    assert sorted(r.v for r in short.collect()) == [1, 5]
    assert " IN (" in short._jdf.queryExecution().optimizedPlan().toString()
    long_list = keep_listed(df, "k", ids, max_literals=1)
    assert sorted(r.v for r in long_list.collect()) == [1, 5]


def test_a_large_k_ranks_like_a_small_one(spark):
    df = spark.range(3000).selectExpr("id", "id div 2 as v")
    ranked = top_k_dense(df, "v", 1200)
    assert ranked.count() == 2400 and ranked.where("rank != 1500 - v or rank > 1200").count() == 0
