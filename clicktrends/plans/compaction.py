"""Merging the small files that folder-by-folder loads leave in the clean table.

The merged days are first stored beside the table, in the folder that repairs
use, and only then put in place of the old ones. A run that is stopped while it
does so is carried on by the next one, so no row is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrends.plans.incremental import apply_repair, finish_repairs, store_repair
from clicktrends.sources.clean_table import (
    FOLDER_COLUMN,
    PARTITION_COLUMN,
    STORED_SCHEMA,
    ingest_log,
    read_clean,
    replace_partitions,
)

# Days of up to this many bytes become one file, larger ones files of about this size.
FILE_BYTES = 128 << 20


def day_files(spark: SparkSession, clean_path: str) -> DataFrame:
    """``click_date, files, bytes`` of every day of a clean table."""
    rows = spark.read.schema(STORED_SCHEMA).parquet(clean_path)
    files = rows.groupBy(PARTITION_COLUMN, F.col("_metadata.file_path").alias("file")).agg(F.max("_metadata.file_size").alias("size"))
    return files.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))


def _merged(rows: DataFrame, parts: dict) -> DataFrame:
    """The rows of each day brought together in as many parts as ``parts`` says, ordered by publisher."""
    day = F.coalesce(F.col(PARTITION_COLUMN).cast("string"), F.lit("undated"))
    count = F.create_map(*[F.lit(x) for d, n in parts.items() for x in ("undated" if d is None else d.isoformat(), n)])[day]
    return (rows.repartition(PARTITION_COLUMN, F.pmod(F.xxhash64("publisher_id", "file_name"), count))
            .sortWithinPartitions(PARTITION_COLUMN, "publisher_id", FOLDER_COLUMN))


def compact_days(spark: SparkSession, clean_path: str, file_bytes: int = FILE_BYTES) -> list:
    """Merge the files of every day that has more than it needs; returns these days, NULL for undated rows.

    Days that are compact stay as they are, byte for byte. A large day is left
    alone while its files have a quarter of ``file_bytes`` on average. Tables
    loaded in increments are not touched: their files belong to batches.
    """
    clean_path = clean_path.rstrip("/")
    if ingest_log(spark, clean_path) is not None:
        return []
    finish_repairs(spark, clean_path)
    size, files = F.col("bytes"), F.col("files")
    scattered = day_files(spark, clean_path).where((files > 1) & ((size <= file_bytes) | (size / files < file_bytes / 4)))
    # One row for each day of the calendar.
    parts = {r[PARTITION_COLUMN]: -(-r["bytes"] // file_bytes) for r in scattered.collect()}
    if not parts:
        return []
    day = F.col(PARTITION_COLUMN)
    rows = read_clean(spark, clean_path, with_folder=True).where(
        F.when(day.isNull(), None in parts).otherwise(day.isin([d for d in parts if d is not None])))
    apply_repair(spark, clean_path, store_repair(spark, clean_path, rows),
                 lambda stored, path: replace_partitions(_merged(stored, parts), path))
    return list(parts)


def compacted_days(spark: SparkSession, clean_path: str) -> DataFrame:
    """Data files, clean rows, publishers and clicks of every day of the table, the NULL day included."""
    rows = read_clean(spark, clean_path).groupBy(PARTITION_COLUMN, "publisher_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_clicks").alias("clicks"))
    days = rows.groupBy(F.col(PARTITION_COLUMN).alias("day")).agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("publishers"), F.sum("clicks").cast("bigint").alias("total_clicks"))
    files = day_files(spark, clean_path)
    return files.join(days, F.col("day").eqNullSafe(F.col(PARTITION_COLUMN))).select(
        PARTITION_COLUMN, "files", "rows", "publishers", "total_clicks")
