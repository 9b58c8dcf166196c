"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Every group is dealt over this many tasks, and over more where one would get more rows than this.
LEAST_BUCKETS = 256
BUCKET_ROWS = 500_000


def running_total(df: DataFrame, group: str, order: list[str], amount: str) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over the group's earlier rows.

    Rows are ordered by a hash bucket of the ``order`` columns, then by those
    columns. Each bucket is summed on its own and then moved up by the totals
    of the buckets before it, so a group that holds a third of all rows is
    still dealt over many tasks. ``df`` is read three times: pass a stored
    table. A NULL group is a group of its own.
    """
    buckets = max(LEAST_BUCKETS, df.count() // BUCKET_ROWS)
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    inside = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    moved = (dealt.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_at"))
             .agg(F.sum(amount).alias("_total"))
             .select("_group", "_at", F.coalesce(F.sum("_total").over(across), F.lit(0)).alias("_moved")))
    return (dealt.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .join(moved, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_at")))
            .withColumn("before", F.col("_inside") + F.col("_moved")).select(*df.columns, "before"))
