"""Totals, dense ranks and top-k with ties.

"Top k" in the click reports means the k highest *distinct* totals, so ties
can make more than k winners; a plain ``limit(k)`` would be wrong.

Scale notes:

* ``top_k_dense`` filters a ``dense_rank`` window on ``rank <= k``. Spark
  plans this with a partial ``WindowGroupLimit`` before the shuffle, so each
  map task forwards only its own top-k rows per group; a hot group (one day
  holding a third of the rows) never moves whole. Beyond k = 1000 Spark no
  longer does so, and an overall ranking takes the next function's way.
* ``dense_rank_all`` ranks every value without a global single-partition
  window: the distinct values are range-partitioned and sorted by Spark, then
  each partition's offset comes from the partition sizes (one row per
  partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrends.operators.joins import materialize


# Largest k for which Spark trims the rows of a ranking before the shuffle.
MAX_TRIMMED = 1000


def group_totals(df: DataFrame, keys: str | list[str], measure: str = "total_clicks",
                 name: str = "total") -> DataFrame:
    """Sum a measure per key (partial aggregation happens before the shuffle)."""
    keys = [keys] if isinstance(keys, str) else keys
    return df.groupBy(*keys).agg(F.sum(measure).cast("bigint").alias(name))


def top_k_dense(df: DataFrame, value: str, k: int = 5, rank_name: str = "rank",
                partition_by: list[str] | None = None) -> DataFrame:
    """Rows whose value is among the k highest distinct values (per partition key).

    ``rank`` is 1 + the number of distinct larger values, as a BIGINT.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if k > MAX_TRIMMED and not partition_by:
        return dense_rank_all(df, value, rank_name).where(F.col(rank_name) <= k)
    w = Window.orderBy(F.col(value).desc())
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(F.col(value).desc())
    ranked = df.withColumn(rank_name, F.dense_rank().over(w))
    return ranked.filter(F.col(rank_name) <= k).withColumn(rank_name, F.col(rank_name).cast("bigint"))


def dense_rank_all(df: DataFrame, value: str, rank_name: str = "rank") -> DataFrame:
    """Attach a dense rank (highest value first) to every row, fully distributed.

    Needs the session's checkpoint folder: the sorted distinct values are
    checkpointed so partition ids and in-partition positions stay fixed.
    """
    distinct = df.select(value).where(F.col(value).isNotNull()).distinct()
    ordered = materialize(distinct.orderBy(F.col(value).desc()))
    indexed = ordered.select(
        value,
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id()
         - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias("_pos"))
    sizes = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    # One row per partition of the sorted values: a size bound by construction.
    ranks = (indexed.join(F.broadcast(offsets), "_part")
             .select(value, (F.col("_offset") + F.col("_pos") + 1).cast("bigint").alias(rank_name)))
    return df.join(ranks, value, "left")


def keep_keys(df: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``df`` whose key is among ``keys`` (a left semi join; NULL never matches)."""
    return df.join(keys, on, "left_semi")
