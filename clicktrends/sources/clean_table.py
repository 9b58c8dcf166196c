"""The clean table: per-file click counts per cleaned publisher id.

One row per leaf folder, file and clean publisher id, stored as Parquet
partitioned by ``click_date`` (the day of the file's time). Undated files get a
NULL day, which Parquet keeps in the default partition and reads back as NULL.

Each row also stores ``folder_path``, the whole path of its folder below the
landing root: ``source_dir`` names only day and hour, which two months share.

A table loaded in increments holds its rows in one partition per batch. The
batch counts only once its entry stands in the table's log, a hidden folder
beside the data, and for an object written by several batches only the last one
counts. :func:`read_clean` applies both, so every report sees whole batches.

Earlier runs stored the same facts in an older layout (text minute label,
``actual_file``, ``path``, a TIMESTAMP ``date`` partition); :func:`from_history`
maps that layout to the current columns without changing any value.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrends.functions.files import day_of, parse_minute_label
from clicktrends.operators.joins import join_small

CLEAN_SCHEMA = T.StructType([
    T.StructField("publisher_id", T.StringType()),
    T.StructField("file_ts", T.TimestampNTZType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("total_clicks", T.LongType()),
    T.StructField("source_dir", T.StringType()),
    T.StructField("click_date", T.DateType()),
])
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]
PARTITION_COLUMN = "click_date"
FOLDER_COLUMN = "folder_path"
BATCH_COLUMN = "ingest_batch"

# The clean columns and the whole folder.
STORED_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, T.StructField(FOLDER_COLUMN, T.StringType())])

# One log file per committed batch. 'object' rows name the objects the batch
# ingested; 'folder' rows hold, per leaf folder, which places of the publisher
# id the batch's records had (the folder's place is decided over all batches).
LOG_DIR = "_ingest_log"
FLAG_COLUMNS = [f"_has__{place}__publisher_id" for place in ("top", "ip_geo", "query")]
LOG_SCHEMA = T.StructType([
    *[T.StructField(name, T.StringType()) for name in ("kind", "file_path", "folder", "file_name", "etag")],
    T.StructField("seq", T.LongType()), T.StructField(BATCH_COLUMN, T.StringType()),
    *[T.StructField(name, T.BooleanType()) for name in FLAG_COLUMNS],
])


def from_history(history: DataFrame) -> DataFrame:
    """Map the older clean-table layout to the current columns.

    'null' minute labels give a NULL ``file_ts``; a NULL ``date`` gives a NULL
    ``click_date``. Ids and names are not touched, so 'null' and '' stay text.
    """
    return history.select(
        F.col("publisher_id"),
        parse_minute_label("file_creation_date").alias("file_ts"),
        F.col("actual_file").alias("file_name"),
        F.col("total_clicks").cast("bigint").alias("total_clicks"),
        F.col("path").alias("source_dir"),
        day_of("date").alias("click_date"),
    )


def log_path(clean_path: str) -> str:
    return f"{clean_path.rstrip('/')}/{LOG_DIR}"


def ingest_log(spark: SparkSession, clean_path: str) -> DataFrame | None:
    """Everything the table's batches recorded; None if it was never loaded in increments."""
    try:
        return spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(log_path(clean_path))
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def latest_objects(log: DataFrame) -> DataFrame:
    """Every object in the log with the entry of the last batch that wrote it."""
    last = F.max_by(F.struct("folder", "file_name", "etag", BATCH_COLUMN), F.col("seq")).alias("last")
    return log.where(F.col("kind") == "object").groupBy("file_path").agg(last).select("file_path", "last.*")


def read_clean(spark: SparkSession, path: str, with_folder: bool = False) -> DataFrame:
    """Read a clean table folder: all rows but those of stopped or replaced batches.

    The schema is given, so partition values parse as DATE (the default
    partition as NULL) and no inference pass runs. A filter on ``click_date``
    prunes partitions. ``with_folder`` adds the whole ``folder_path``.
    """
    columns = [*CLEAN_COLUMNS, FOLDER_COLUMN] if with_folder else CLEAN_COLUMNS
    log = ingest_log(spark, path)
    if log is None:
        return spark.read.schema(STORED_SCHEMA).parquet(path).select(*columns)
    stored = spark.read.schema(T.StructType([*STORED_SCHEMA.fields, T.StructField(BATCH_COLUMN, T.StringType())])).parquet(path)
    counted = latest_objects(log).select(F.col("folder").alias(FOLDER_COLUMN), "file_name", BATCH_COLUMN)
    return join_small(stored, counted, [FOLDER_COLUMN, "file_name", BATCH_COLUMN], "left_semi").select(*columns)


def _for_write(df: DataFrame) -> DataFrame:
    # One writer per (day, leaf folder): few files per day partition, and a hot
    # folder's rows (already aggregated) stay in one task. Rows are ordered by
    # publisher inside each day, so Parquet row-group statistics let a filter
    # on publisher ids skip most of a day's data.
    folder = F.col(FOLDER_COLUMN) if FOLDER_COLUMN in df.columns else F.lit(None).cast("string").alias(FOLDER_COLUMN)
    return (df.select(*CLEAN_COLUMNS, folder).repartition(PARTITION_COLUMN, "source_dir")
            .sortWithinPartitions(PARTITION_COLUMN, "publisher_id"))


def write_clean(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write clean rows partitioned by day.

    ``append`` adds files next to the existing ones and never rewrites them, so
    appending the same rows twice stores them twice. ``overwrite`` replaces the
    whole table.
    """
    _for_write(df).write.mode(mode).partitionBy(PARTITION_COLUMN).parquet(path)


def replace_partitions(df: DataFrame, path: str) -> None:
    """Replace the day partitions that ``df`` has rows for, with the files as ``df`` is laid out."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION_COLUMN).parquet(path))


def replace_days(df: DataFrame, path: str, days: list | None = None) -> None:
    """Replace the day partitions that ``df`` has rows for, and empty the others among ``days``.

    Uses dynamic partition overwrite: other days' files are left byte for byte.
    """
    replace_partitions(_for_write(df), path)
    left = {r[0] for r in df.select(PARTITION_COLUMN).distinct().collect()} if days else set()
    for day in set(days or []) - left:
        name = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
        no_rows = df.sparkSession.createDataFrame([], STORED_SCHEMA).drop(PARTITION_COLUMN)
        no_rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{PARTITION_COLUMN}={name}")
