"""The object listing of the landing prefix: deliveries, folders, a current catalog.

A listing row is one delivery of an object (``file_path``, ``arrived_at``,
``size_bytes``, ``etag``). The same row can be listed twice, and an object can
be delivered again later with a new etag. A delivery is identified by its
``(arrived_at, etag)`` pair; the object's current state is its latest
delivery (greatest ``arrived_at``, then greatest ``etag``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrends.functions.files import day_of, file_name_of, file_time, minutes_between, source_dir_of
from clicktrends.operators.joins import materialize
from clicktrends.sources.records import is_blank

CATALOG_COLUMNS = ["file_path", "first_arrival", "last_arrival", "size_bytes", "etag", "deliveries"]


# Every delivery of an object, kept so that a listing row merged again changes nothing.
HISTORY = "history"


def _latest(col: str):
    return F.max_by(F.col(col), F.struct("arrived_at", "etag"))


def object_catalog(listing: DataFrame) -> DataFrame:
    """One row per object: first and last arrival, current size and etag, deliveries and their history."""
    return listing.groupBy("file_path").agg(
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        _latest("size_bytes").cast("bigint").alias("size_bytes"),
        _latest("etag").alias("etag"),
        F.countDistinct("arrived_at", "etag").cast("bigint").alias("deliveries"),
        F.collect_set(F.struct("arrived_at", "etag", F.col("size_bytes").cast("bigint").alias("size_bytes"))).alias(HISTORY))


def merge_listing(catalog: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of listing rows into the catalog by ``file_path``.

    The catalog's own deliveries and the batch's are summed up together, so
    batches may come in any order and any number of times.
    """
    known = catalog.select("file_path", F.inline(HISTORY))
    return object_catalog(known.unionByName(batch.select("file_path", "arrived_at", "etag", "size_bytes")))


CATALOG_PARTITION = "day_folder"


def _catalog_schema() -> T.StructType:
    return T.StructType([
        T.StructField("file_path", T.StringType()),
        T.StructField("first_arrival", T.TimestampNTZType()),
        T.StructField("last_arrival", T.TimestampNTZType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("etag", T.StringType()),
        T.StructField("deliveries", T.LongType()),
        T.StructField(HISTORY, T.ArrayType(T.StructType([
            T.StructField("arrived_at", T.TimestampNTZType()), T.StructField("etag", T.StringType()),
            T.StructField("size_bytes", T.LongType())]))),
        T.StructField(CATALOG_PARTITION, T.StringType()),
    ])


def read_catalog(spark: SparkSession, catalog_path: str) -> DataFrame:
    """The catalog table (empty before the first upsert)."""
    try:
        return spark.read.schema(_catalog_schema()).parquet(catalog_path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], _catalog_schema())
        raise


def upsert_listing(spark: SparkSession, catalog_path: str, batch: DataFrame) -> None:
    """Merge one batch of listing rows into the catalog table, in place.

    The table is partitioned by the day folder of each object; only the
    partitions the batch touches are read and rewritten (dynamic partition
    overwrite), every other partition stays as it is. The merged content is
    checkpointed before the overwrite, so the job never reads what it replaces.
    """
    day = F.split(source_dir_of("file_path"), "/").getItem(0)
    batch = materialize(batch.select("file_path", "arrived_at", "etag", "size_bytes")
                        .withColumn(CATALOG_PARTITION, day))
    touched = [r[0] for r in batch.select(CATALOG_PARTITION).distinct().collect()]
    if not touched:
        return
    current = read_catalog(spark, catalog_path).where(F.col(CATALOG_PARTITION).isin(touched))
    merged = merge_listing(current.drop(CATALOG_PARTITION), batch.drop(CATALOG_PARTITION))
    merged = materialize(merged.withColumn(CATALOG_PARTITION, day))
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(CATALOG_PARTITION).parquet(catalog_path))


def file_arrival_lag(listing: DataFrame) -> DataFrame:
    """Per object: time from its name, first arrival, deliveries and the lag in minutes."""
    per = listing.groupBy("file_path").agg(
        F.min("arrived_at").alias("first_arrival"),
        F.countDistinct("arrived_at", "etag").cast("bigint").alias("deliveries"))
    ts = file_time(file_name_of("file_path"))
    lag = minutes_between("file_ts", "first_arrival")
    return (per.withColumn("file_ts", ts)
            .select("file_path", "file_ts", "first_arrival", "deliveries", lag.cast("double").alias("lag_minutes")))


def landing_folder_discovery(listing: DataFrame) -> DataFrame:
    """Per leaf folder: objects, empty objects and current bytes (latest delivery of each)."""
    current = object_catalog(listing)
    return (current.groupBy(source_dir_of("file_path").alias("source_dir"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("objects"),
                 F.count(F.when(F.col("size_bytes") == 0, F.lit(1))).cast("bigint").alias("empty_objects"),
                 F.sum("size_bytes").cast("bigint").alias("bytes")))


def landing_delivery_audit(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Each object's size in the listing against the bytes that landed, and what that means.

    A listed object's size is that of its latest delivery. Every landed line
    counts its UTF-8 bytes and a newline. ``status`` is 'unlisted', 'empty',
    'missing' (listed with a size, no lines), 'complete' or 'different'.
    """
    latest = F.max(F.struct("arrived_at", "etag", "size_bytes")).getField("size_bytes")
    listed = listing.groupBy("file_path").agg(latest.cast("bigint").alias("listed_bytes"))
    landed = lines.groupBy("file_path").agg(F.sum(F.octet_length("line") + 1).cast("bigint").alias("landed_bytes"))
    size, got = F.col("listed_bytes"), F.col("landed_bytes")
    status = (F.when(size.isNull(), "unlisted").when((size == 0) & (got == 0), "empty")
              .when(got == 0, "missing").when(size == got, "complete").otherwise("different"))
    return (listed.join(landed, "file_path", "full")
            .select("file_path", "listed_bytes", F.coalesce("landed_bytes", F.lit(0).cast("bigint")).alias("landed_bytes"))
            .withColumn("status", status))


def day_completeness(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Per file day and day of waiting: clicks that became known then, all known by then, and their share.

    An object's clicks become known with its first delivery. Objects that are
    undated or not listed are left out.
    """
    clicks = lines.where(~is_blank("line")).groupBy("file_path").agg(F.count(F.lit(1)).alias("clicks"))
    first = listing.groupBy("file_path").agg(F.min("arrived_at").alias("arrived_at"))
    day = day_of(file_time(file_name_of("file_path")))
    known = (clicks.join(first, "file_path").select(day.alias("click_date"), "arrived_at", "clicks")
             .where(F.col("click_date").isNotNull() & F.col("arrived_at").isNotNull())
             .groupBy("click_date", F.date_diff(day_of("arrived_at"), "click_date").alias("days_after"))
             .agg(F.sum("clicks").cast("bigint").alias("new_clicks")))
    # A day has one row for each day on which files of it arrived.
    of_day = Window.partitionBy("click_date")
    so_far = F.sum("new_clicks").over(of_day.orderBy("days_after"))
    return known.select("click_date", "days_after", "new_clicks", so_far.cast("bigint").alias("known_clicks"),
                        (so_far / F.sum("new_clicks").over(of_day)).alias("known_share"))
