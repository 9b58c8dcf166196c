"""Gaussian smoothing of per-key daily series, as a window expression.

For a series x[0..n-1] (ordered by day, gaps not filled) the smoothed value is

    y[i] = sum_{j=-r..r} w[j] * x[m(i + j)]
    w[j] = exp(-j^2 / (2 sigma^2)) / sum_k exp(-k^2 / (2 sigma^2))
    r    = int(truncate * sigma + 0.5)            (4 for sigma 1)
    m(p) = min(q, 2n - 1 - q),  q = p mod 2n       (mirror: d c b a | a b c d | d c b a)

This is the usual 'reflect' boundary Gaussian filter. It runs as one window
partitioned by the key: the neighbours come from ``collect_list`` over a
``rowsBetween(-r, r)`` frame, so no series is ever packed into one row and no
Python runs. Each series is a key's days, so a partition holds at most one
row per day even for the busiest publisher.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gaussian_weights(sigma: float = 1.0, truncate: float = 4.0) -> list[float]:
    """Normalised kernel weights for offsets -r..r."""
    if sigma <= 0:
        raise ValueError("sigma must be positive")
    radius = int(truncate * sigma + 0.5)
    raw = [math.exp(-(j * j) / (2.0 * sigma * sigma)) for j in range(-radius, radius + 1)]
    total = sum(raw)
    return [w / total for w in raw]


def gaussian_smooth(df: DataFrame, key: str | list[str], order: str, value: str,
                    sigma: float = 1.0, truncate: float = 4.0, out: str = "smoothed",
                    integer_output: bool = False) -> DataFrame:
    """Add the smoothed value of each row's position in its key's series.

    Rows with a NULL ``value`` or ``order`` must be removed first (and there
    must be one row per key and order value), because positions are counted
    over the rows present. With ``integer_output`` the result is truncated to
    a BIGINT, as a filter over integer input returns integers; it is rounded
    to 9 decimals first, so summation noise never drops a whole number to the
    integer below.
    """
    keys = [key] if isinstance(key, str) else list(key)
    weights = gaussian_weights(sigma, truncate)
    radius = (len(weights) - 1) // 2
    by_key = Window.partitionBy(*keys)
    ordered = by_key.orderBy(order)
    frame = ordered.rowsBetween(-radius, radius)

    staged = (df
              .withColumn("_i", F.row_number().over(ordered) - 1)
              .withColumn("_n", F.count(F.lit(1)).over(by_key))
              .withColumn("_near", F.collect_list(F.col(value).cast("double")).over(frame)))
    i, n = F.col("_i"), F.col("_n")
    start = F.greatest(i - radius, F.lit(0))
    total = None
    for offset, w in zip(range(-radius, radius + 1), weights):
        q = F.pmod(i + offset, 2 * n)
        mirrored = F.least(q, 2 * n - 1 - q)
        term = F.lit(w) * F.element_at(F.col("_near"), (mirrored - start + 1).cast("int"))
        total = term if total is None else total + term
    if integer_output:
        total = F.floor(F.round(total, 9)).cast("bigint")
    return staged.withColumn(out, total).drop("_i", "_n", "_near")


def smooth_sparse(df: DataFrame, at: str, value: str, sigma: float = 1.0, truncate: float = 4.0,
                  out: str = "smoothed") -> DataFrame:
    """Smooth a series on a regular grid of whole numbers ``at``, where positions without a row are zero.

    Every value is spread over its neighbours with the kernel's weights and the
    shares are added up by position. No task needs a stretch of the series, so
    it may be of any length. The result has ``at``, ``value`` and ``out`` for
    every position within reach of a row.
    """
    weights = gaussian_weights(sigma, truncate)
    radius = (len(weights) - 1) // 2
    shares = F.array(*[F.struct((F.col(at) + j).alias("to"), (F.lit(w) * F.col(value)).alias("share"),
                                (F.col(value) if j == 0 else F.lit(0)).cast("double").alias("own"))
                       for j, w in zip(range(-radius, radius + 1), weights, strict=True)])
    return (df.select(F.explode(shares).alias("s")).groupBy(F.col("s.to").alias(at))
            .agg(F.sum("s.own").cast(df.schema[value].dataType).alias(value), F.sum("s.share").alias(out)))
