"""Approximate answers in bounded memory.

* Distinct counts: HyperLogLog++ (``approx_count_distinct``), one small sketch
  per group, merged map-side.
* Quantiles: Spark's Greenwald-Khanna ``percentile_approx``; every answer is a
  value of the data whose rank is within ``1/accuracy`` of the target.
* Heavy hitters: a weighted Misra-Gries summary. Each Arrow batch of a task is
  folded into a summary of at most ``counters`` keys, summaries of all tasks
  are merged the same way, and the estimate of every key is within
  ``total / (counters + 1)`` of its true weight. Memory per task is bounded by
  the counter count, whatever the number of distinct keys.
* Sampling: a Bernoulli sample decided per row by a seeded hash of the row's
  identity, so the same seed keeps the same rows however the data is split.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrends.operators.joins import materialize


def approx_distinct_by(df: DataFrame, group: str | list[str], column: str,
                       rsd: float = 0.01, name: str = "estimate") -> DataFrame:
    """Estimated distinct values of ``column`` per group (DOUBLE)."""
    groups = [group] if isinstance(group, str) else group
    return df.groupBy(*groups).agg(
        F.approx_count_distinct(column, rsd).cast("double").alias(name))


def approx_quantiles_by(df: DataFrame, group: str | list[str], column: str,
                        quantiles: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``column`` per group, one output column per quantile."""
    groups = [group] if isinstance(group, str) else group
    names = list(quantiles)
    probs = F.array(*[F.lit(float(quantiles[n])) for n in names])
    agg = df.groupBy(*groups).agg(F.percentile_approx(column, probs, accuracy).alias("_q"))
    return agg.select(*groups, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _reduce(counts: dict, counters: int) -> dict:
    """Misra-Gries step: keep at most ``counters`` keys by taking the
    (counters+1)-th largest count off every key."""
    if len(counts) <= counters:
        return counts
    cut = sorted(counts.values(), reverse=True)[counters]
    return {k: v - cut for k, v in counts.items() if v > cut}


def _summarize(batches: Iterator[pd.DataFrame], counters: int) -> Iterator[pd.DataFrame]:
    summary: dict = {}
    total = 0
    for pdf in batches:
        if pdf.empty:
            continue
        total += int(pdf["w"].sum())
        grouped = pdf.groupby("k", dropna=False, sort=False)["w"].sum()
        for key, weight in grouped.items():
            key = None if pd.isna(key) else key
            summary[key] = summary.get(key, 0) + int(weight)
        summary = _reduce(summary, counters)
    rows = [(k, v, 0) for k, v in summary.items()] + [(None, 0, total)]
    yield pd.DataFrame(rows, columns=["k", "w", "t"])


_SUMMARY_SCHEMA = T.StructType([
    T.StructField("k", T.StringType()),
    T.StructField("w", T.LongType()),
    T.StructField("t", T.LongType()),
])


def heavy_hitters(df: DataFrame, key: str, weight: str, min_share: float = 0.01,
                  counters: int = 2000, name: str = "estimate") -> DataFrame:
    """Keys holding at least ``min_share`` of the total weight, with estimates.

    Every key at or above ``min_share`` is reported. The error of each
    estimate is at most ``total / (counters + 1)`` before centring and half of
    that after; a key is reported when its estimate is within the error bound
    of the share, so no key far below the share is reported. Weights must be
    non-negative integers.
    """
    counters = int(counters)
    partial = (df.select(F.col(key).cast("string").alias("k"), F.col(weight).cast("bigint").alias("w"))
               .mapInPandas(lambda it: _summarize(it, counters), _SUMMARY_SCHEMA))
    # Merge the task summaries: sum per key (distributed), then one more
    # Misra-Gries reduction whose cut value comes from a bounded top-N.
    summed = materialize(partial.groupBy("k").agg(F.sum("w").alias("w"), F.sum("t").alias("t")))
    total = summed.agg(F.sum("t")).first()[0] or 0
    largest = [r[0] for r in summed.where(F.col("w") > 0).orderBy(F.col("w").desc())
               .select("w").limit(counters + 1).collect()]
    cut = largest[counters] if len(largest) > counters else 0
    bound = total / (counters + 1)
    estimate = F.col("w") - F.lit(cut) + F.lit(bound / 2)
    return (summed.where((F.col("w") > F.lit(cut)) & (estimate + F.lit(bound / 2) >= F.lit(min_share * total)))
            .select(F.col("k").alias(key), estimate.cast("double").alias(name)))


def hash_sample(df: DataFrame, identity: list[str], fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision is a seeded 64-bit hash of the row's identity columns mapped
    to [0, 1); it does not depend on partitioning or task retries.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be within [0, 1]")
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in identity])
    unit = (F.pmod(h, F.lit(1 << 53).cast("bigint")).cast("double") / float(1 << 53))
    return df.where(unit < F.lit(fraction))
