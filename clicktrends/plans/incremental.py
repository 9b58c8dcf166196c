"""Loading the clean table piece by piece: backfills, day reloads, increments, repairs.

Replacing part of a day-partitioned table uses dynamic partition overwrite:
only the days concerned are replaced, every other partition is left byte for
byte. Because a day holds rows of many folders and files, the
new content of a replaced day is its old rows minus the rows being reloaded,
plus the reloaded rows; that content is checkpointed first, so the table is
never read and overwritten by the same job.

The incremental ingest keeps durable progress next to the table, in a hidden
``_ingest_log`` folder that table readers skip. Each batch writes its rows to
partitions of their own (``click_date`` / ``ingest_batch``), and only then
records its objects in the log with a single-file write; that log file is the
commit. :func:`clicktrends.sources.clean_table.read_clean` sees only the rows of
logged batches, so a batch stopped half-way is never visible, and a restart simply plans the
same objects again under a new batch id.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrends.functions.files import file_name_of, folder_of
from clicktrends.operators.joins import materialize
from clicktrends.operators.schema import place_flags
from clicktrends.plans.ingest import ID_FIELDS, clean_rows_from_files, file_id_counts, rows_from_counts
from clicktrends.sources.clean_table import (
    BATCH_COLUMN,
    FLAG_COLUMNS,
    FOLDER_COLUMN,
    LOG_SCHEMA,
    ingest_log,
    latest_objects,
    log_path,
    read_clean,
    replace_days,
    write_clean,
)


def _in_days(days: list) -> Column:
    """True for rows of the given days, where None stands for undated rows."""
    dated = F.col("click_date").isin([d for d in days if d is not None])
    return dated | F.col("click_date").isNull() if None in days else dated


def _replace_rows(spark: SparkSession, new_rows: DataFrame, clean_path: str, replaced: DataFrame | None = None) -> None:
    """Put ``new_rows`` in place of the table's rows of the same files and of the ``replaced`` ones.

    Only the days that either side touches are read and rewritten. A day left
    without rows keeps its partition, with an empty file in it.
    """
    file = [FOLDER_COLUMN, "file_name"]
    gone = new_rows.select(*file, "click_date")
    if replaced is not None:
        gone = gone.unionByName(replaced.select(*file, "click_date"))
    gone = materialize(gone.distinct())
    # Days are bounded by the calendar span of one load; as a literal filter on
    # the partition column they also prune the read to those days.
    days = [r[0] for r in gone.select("click_date").distinct().collect()]
    existing = read_clean(spark, clean_path, with_folder=True).where(_in_days(days))
    kept = existing.join(gone.select(*file).distinct(), file, "left_anti")
    replace_days(materialize(kept.unionByName(new_rows)), clean_path, days)


def backfill_folders(spark: SparkSession, landing_root: str, first_day: str, last_day: str,
                     clean_path: str, month: str = "") -> None:
    """Re-run the clean-up job for day folders ``first_day``..``last_day`` (inclusive) only.

    ``month`` is the folder of those days below the landing root. Reads just
    their hour folders, whatever the file names say, and replaces exactly their
    rows in the clean table; folders of other months may bear the same names.
    """
    days = [f"{d:02d}" for d in range(int(first_day), int(last_day) + 1)]
    root, above = landing_root.rstrip("/"), f"{month.strip('/')}/" if month else ""
    new_rows = clean_rows_from_files(spark, f"{root}/{above}{{{','.join(days)}}}/*/*", validate=False, relative_root=root)
    in_range = F.substring_index(FOLDER_COLUMN, "/", above.count("/") + 1).isin([above + d for d in days])
    _replace_rows(spark, new_rows, clean_path, read_clean(spark, clean_path, with_folder=True).where(in_range))


def reload_days(spark: SparkSession, source: str | list[str], clean_path: str) -> None:
    """Reload from the landing files every day (the NULL day included) they have rows for.

    Within those days, rows of the reloaded files are replaced (whatever was
    there, e.g. a batch appended twice); rows of other files stay.
    """
    _replace_rows(spark, clean_rows_from_files(spark, source, validate=False), clean_path)


# ---- incremental ingest -----------------------------------------------------


def _ntz(value):
    """A zone-free time literal from a datetime or 'yyyy-MM-dd HH:mm:ss[.ffffff]' text."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.to_timestamp_ntz(F.lit(text))


def _log_so_far(spark: SparkSession, clean_path: str) -> DataFrame:
    log = ingest_log(spark, clean_path)
    return spark.createDataFrame([], LOG_SCHEMA) if log is None else log


def folder_state(log: DataFrame) -> DataFrame:
    """Per leaf folder, the publisher-id places seen in all committed batches."""
    return log.where(F.col("kind") == "folder").groupBy("folder").agg(*[F.max(c).alias(c) for c in FLAG_COLUMNS])


def plan_increment(spark: SparkSession, listing: DataFrame, clean_path: str, until=None,
                   redeliveries: str = "ignore") -> DataFrame:
    """Objects to ingest next: visible by ``until`` and not yet ingested.

    Visibility is the object's first ``arrived_at``. With
    ``redeliveries='replace'`` an ingested object whose latest delivery has a
    different etag is planned again, and its new counts replace the old ones.
    """
    if redeliveries not in ("ignore", "replace"):
        raise ValueError("redeliveries must be 'ignore' or 'replace'")
    visible = listing if until is None else listing.where(F.col("arrived_at") <= _ntz(until))
    objects = visible.groupBy("file_path").agg(
        F.min("arrived_at").alias("first_arrival"),
        F.max_by("etag", F.struct("arrived_at", "etag")).alias("etag"))
    last = latest_objects(_log_so_far(spark, clean_path))
    if redeliveries == "ignore":
        return objects.join(last.select("file_path"), "file_path", "left_anti")
    seen = last.select("file_path", F.col("etag").alias("_logged"), F.lit(True).alias("_seen"))
    joined = objects.join(seen, "file_path", "left")
    return joined.where(F.col("_seen").isNull() | ~F.col("_logged").eqNullSafe(F.col("etag"))).drop("_logged", "_seen")


def _merge_flags(old: DataFrame, new: DataFrame) -> DataFrame:
    both = old.unionByName(new)
    return both.groupBy("folder").agg(*[F.max(c).alias(c) for c in FLAG_COLUMNS])


def write_increment(spark: SparkSession, planned: list, landing_root: str, clean_path: str) -> tuple:
    """Write the rows of the planned objects under a new batch id (not yet visible).

    Each folder's id place is decided over everything committed so far plus
    this batch. When the batch changes a folder's place, the folder's earlier
    objects are ingested again in this batch, so the table always equals one
    full ingest of the objects seen. Returns the batch id, the objects written
    (planned and re-ingested, as (file_path, etag) pairs) and this batch's
    folder flags, all of which :func:`commit_increment` records.
    """
    batch = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    root = landing_root.rstrip("/")
    if ingest_log(spark, clean_path) is None:
        # From its first row on, readers must know that the table is loaded in batches.
        _write_log(spark.createDataFrame([("start",)], "kind string"), 0, "start", clean_path)
    log = materialize(_log_so_far(spark, clean_path))
    objects = [(r["file_path"], r["etag"]) for r in planned]
    counts = file_id_counts(spark, [f"{root}/{p}" for p, _ in objects], relative_root=root)
    batch_flags = place_flags(counts, "folder", ID_FIELDS)
    old = folder_state(log)
    merged = materialize(_merge_flags(old, batch_flags))
    changed = (merged.join(old.select("folder", *[F.col(c).alias(f"_old{c}") for c in FLAG_COLUMNS]), "folder")
               .where(F.greatest(*[(F.col(c) != F.col(f"_old{c}")).cast("int") for c in FLAG_COLUMNS]) > 0)
               .select("folder"))
    planned_paths = spark.createDataFrame([(p,) for p, _ in objects], "file_path string")
    again = (latest_objects(log).join(changed, "folder", "left_semi")
             .join(planned_paths, "file_path", "left_anti").select("file_path", "etag").collect())
    if again:
        objects += [(r["file_path"], r["etag"]) for r in again]
        extra = file_id_counts(spark, [f"{root}/{r['file_path']}" for r in again], relative_root=root)
        counts = counts.unionByName(extra)
    rows = rows_from_counts(counts, flags=merged)
    (rows.withColumn(BATCH_COLUMN, F.lit(batch))
         .repartition("click_date", "source_dir").sortWithinPartitions("click_date", "publisher_id")
         .write.mode("append").partitionBy("click_date", BATCH_COLUMN).parquet(clean_path))
    return batch, objects, batch_flags


def _write_log(entries: DataFrame, seq: int, batch: str, clean_path: str) -> None:
    """Write a batch's log entries as one file; columns that an entry lacks are NULL."""
    stamped = entries.withColumn("seq", F.lit(seq).cast("bigint")).withColumn(BATCH_COLUMN, F.lit(batch))
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA if f.name not in stamped.columns]
    log = stamped.select("*", *missing).select(*LOG_SCHEMA.names)
    log.coalesce(1).write.mode("overwrite").parquet(f"{log_path(clean_path)}/{batch}")


def commit_increment(spark: SparkSession, written: tuple, clean_path: str) -> None:
    """Record the batch's objects and folder flags in one single-file write: the commit."""
    batch, objects, batch_flags = written
    seq = _log_so_far(spark, clean_path).agg(F.max("seq")).first()[0] + 1
    entries = spark.createDataFrame(objects, "file_path string, etag string").select(
        F.lit("object").alias("kind"), "file_path", folder_of("file_path").alias("folder"),
        file_name_of("file_path").alias("file_name"), "etag")
    folders = batch_flags.select(F.lit("folder").alias("kind"), "folder", *FLAG_COLUMNS)
    _write_log(entries.unionByName(folders, allowMissingColumns=True), seq, batch, clean_path)


def ingest_increment(spark: SparkSession, listing: DataFrame, landing_root: str, clean_path: str,
                     until=None, redeliveries: str = "ignore", batch_objects: int = 100_000) -> int:
    """Ingest the objects visible by ``until`` that are not ingested yet; returns how many.

    A run with nothing new writes nothing. Objects are taken in arrival order,
    at most ``batch_objects`` to a committed batch: the paths of one batch go to
    the driver as the list of files to read, so a first load of a long listing
    runs as several batches. File contents never pass the driver.
    """
    done = 0
    while True:
        waiting = plan_increment(spark, listing, clean_path, until, redeliveries)
        planned = waiting.orderBy(F.asc_nulls_last("first_arrival"), "file_path").limit(batch_objects).collect()
        if planned:
            commit_increment(spark, write_increment(spark, planned, landing_root, clean_path), clean_path)
        done += len(planned)
        if len(planned) < batch_objects:
            return done


# ---- repair -------------------------------------------------------------------

REPAIR_DIR = "_repairs"
REPAIR_LOG = "_repair_log"


def _repairs(spark: SparkSession, clean_path: str) -> dict[str, set[str]]:
    """The states noted for each repair of the table."""
    try:
        log = spark.read.schema("repair string, state string").parquet(f"{clean_path}/{REPAIR_LOG}")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise
    states: dict[str, set[str]] = {}
    for row in log.collect():
        states.setdefault(row["repair"], set()).add(row["state"])
    return states


def _note_repair(spark: SparkSession, clean_path: str, repair: str, state: str) -> None:
    note = spark.createDataFrame([(repair, state)], "repair string, state string").coalesce(1)
    note.write.mode("append").parquet(f"{clean_path}/{REPAIR_LOG}")


def prepare_repair(spark: SparkSession, clean_path: str) -> str | None:
    """Store the days that hold repeated rows, each distinct row once, beside the table.

    Returns the repair's name, or None if no row is stored twice. The table
    itself is not touched yet.
    """
    rows = read_clean(spark, clean_path, with_folder=True)
    doubled = rows.groupBy(*rows.columns).count().where(F.col("count") > 1).select("click_date").distinct()
    days = [r[0] for r in doubled.collect()]
    return store_repair(spark, clean_path, rows.where(_in_days(days)).distinct()) if days else None


def store_repair(spark: SparkSession, clean_path: str, rows: DataFrame) -> str:
    """Store the new rows of whole days beside the table; returns the repair's name."""
    repair = f"repair-{uuid.uuid4().hex[:12]}"
    write_clean(rows, f"{clean_path}/{REPAIR_DIR}/{repair}", "overwrite")
    _note_repair(spark, clean_path, repair, "ready")
    return repair


def apply_repair(spark: SparkSession, clean_path: str, repair: str,
                 replace: Callable[[DataFrame, str], None] = replace_days) -> None:
    """Put the stored days in place of the table's; doing so again gives the same table."""
    replace(read_clean(spark, f"{clean_path}/{REPAIR_DIR}/{repair}", with_folder=True), clean_path)
    _note_repair(spark, clean_path, repair, "done")


def finish_repairs(spark: SparkSession, clean_path: str) -> int:
    """Carry out repairs that were stopped after their days had been stored; returns how many."""
    stopped = [name for name, states in _repairs(spark, clean_path).items() if "done" not in states]
    for repair in stopped:
        apply_repair(spark, clean_path, repair)
    return len(stopped)


def repair_doubled_loads(spark: SparkSession, clean_path: str) -> int:
    """Keep one of all rows that are equal in every column; returns how many repairs were applied.

    Only days that hold such copies are rewritten, and only after their new
    content is stored under the table's hidden ``_repairs`` folder. A repair
    that was stopped while it replaced days is first carried out again from
    there, so no row can be lost. Run it again before loading anything else. Tables loaded in increments need no repair.
    """
    clean_path = clean_path.rstrip("/")
    if ingest_log(spark, clean_path) is not None:
        return 0
    stopped = finish_repairs(spark, clean_path)
    repair = prepare_repair(spark, clean_path)
    if repair:
        apply_repair(spark, clean_path, repair)
    return stopped + (repair is not None)
