"""The clean-up job: landing click logs to the clean table.

Each non-blank line of a landing file is one click, malformed lines included
(they count for the id 'null'). The publisher id is taken per leaf folder from
the first place that has it (top level, then ``ip_geo``, then ``query``),
cleaned, and counted per leaf folder, file and clean id. The file's time comes
from its name.

Plan, designed for very large inputs:

1. One scan of the JSON files with a declared schema (no inference pass).
   Each line is reduced to its folder, file and the id text found at each
   place, and counted right away: ``groupBy`` with map-side partial
   aggregation, so what is shuffled is per-file id counts, not clicks. Long
   junk ids are already cut here, which shrinks the groups further.
2. These counts are checkpointed. The required-field check runs on them, so a
   bad input fails before anything is written.
3. Which place each folder uses comes from the counts (one row per folder),
   broadcast after a size check and joined back; the final aggregation sums
   the counts per folder, file and clean id. File times are computed once per
   group, not once per click.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrends.functions.files import day_of, file_time, folder_of
from clicktrends.functions.ids import clean_publisher_id, cut_long_id
from clicktrends.operators.joins import join_small, materialize
from clicktrends.operators.schema import place_flags, place_values, resolve_places
from clicktrends.sources.clean_table import CLEAN_COLUMNS, FOLDER_COLUMN, write_clean
from clicktrends.sources.records import (
    ID_SCHEMA,
    PLACES,
    add_file_lineage,
    has_top_field,
    landing_folders,
    scan_click_files,
    variant_text,
)

# Where the publisher id may sit, in clash order.
ID_FIELDS = {"publisher_id": PLACES}


class MissingFieldError(ValueError):
    """The input lacks a field the clean-up job needs; nothing was written."""


def _has_field(records: DataFrame, name: str) -> Column:
    """True where the record has the struct, if only with a null value (looked up in its text, if kept)."""
    found = F.col(name).isNotNull()
    return F.when(found, True).otherwise(has_top_field("line", name)) if "line" in records.columns else found


def id_place_counts(records: DataFrame, keys: list[str], cut: bool = True,
                    sums: tuple[str, ...] = ()) -> DataFrame:
    """Clicks per ``keys`` and id text at each place (with presence flags).

    With ``cut`` the ids are shortened by the cleaning rule already (the rule
    works per place), so junk ids collapse into few groups. ``sums`` names
    numeric record fields summed alongside the click count.
    """
    to_value = (lambda c: cut_long_id(variant_text(c))) if cut else variant_text
    structs = [_has_field(records, name).alias(f"_struct_{name}") for name in ("ip_geo", "query")]
    narrow = records.select(*keys, *place_values(ID_FIELDS, to_value), *structs, *sums)
    groups = [c for c in narrow.columns if c not in sums]
    return narrow.groupBy(*groups).agg(F.count(F.lit(1)).alias("clicks"),
                                       *[F.sum(c).alias(c) for c in sums])


def check_required_fields(counts: DataFrame) -> None:
    """Raise unless some record has ``ip_geo``, some has ``query`` and some has a publisher id."""
    has_id = F.max(F.col("_has__top__publisher_id") | F.col("_has__ip_geo__publisher_id")
                   | F.col("_has__query__publisher_id"))
    row = counts.agg(F.max("_struct_ip_geo").alias("ip_geo"), F.max("_struct_query").alias("query"),
                     has_id.alias("publisher_id")).first()
    missing = [name for name in ("ip_geo", "query", "publisher_id") if not row[name]]
    if missing:
        raise MissingFieldError(f"input has no {', '.join(missing)} field; nothing written")


def resolved_id_counts(records: DataFrame, keys: list[str], cut: bool = True,
                       validate: bool = True,
                       lineage: Callable[[DataFrame], DataFrame] | None = None,
                       sums: tuple[str, ...] = ()) -> DataFrame:
    """Clicks per ``keys`` and raw id (``publisher_id``) after the folder's place rule.

    ``keys`` must include ``folder``, unless ``lineage`` is given: then ``keys``
    is a raw per-file key and ``lineage`` turns it into ``folder``, ``source_dir``
    and ``file_name`` on the (much smaller) per-file counts. The id is the raw
    text (cut when ``cut``), NULL when the chosen place has none.
    """
    counts = materialize(id_place_counts(records, keys, cut, sums))
    if validate:
        check_required_fields(counts)
    counts = counts.drop("_struct_ip_geo", "_struct_query")
    if lineage is not None:
        counts = lineage(counts)
    return resolve_places(counts, place_flags(counts, "folder", ID_FIELDS), "folder", ID_FIELDS)


def rows_from_counts(counts: DataFrame, flags: DataFrame | None = None) -> DataFrame:
    """Clean rows, with their ``folder_path``, from per-file id counts (lineage, place columns, ``clicks``).

    ``flags`` (one row per folder, the columns of :func:`place_flags`, already
    checkpointed) fixes each folder's place; by default it is computed from
    ``counts``. An incremental load passes the flags of everything loaded so far.
    """
    counts = counts.drop("_struct_ip_geo", "_struct_query")
    given = flags is not None
    resolved = resolve_places(counts, flags if given else place_flags(counts, "folder", ID_FIELDS), "folder",
                              ID_FIELDS, flags_materialized=given)
    rows = (resolved.withColumn("publisher_id", clean_publisher_id("publisher_id"))
            .groupBy(F.col("folder").alias(FOLDER_COLUMN), "source_dir", "file_name", "publisher_id")
            .agg(F.sum("clicks").cast("bigint").alias("total_clicks")))
    return (rows.withColumn("file_ts", file_time("file_name"))
            .withColumn("click_date", day_of("file_ts"))
            .select(*CLEAN_COLUMNS, FOLDER_COLUMN))


def clean_rows(records: DataFrame, validate: bool = True, file_key: str | None = None,
               lineage: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The clean table's rows from parsed click records (see the module notes).

    Records carry ``folder``, ``source_dir`` and ``file_name``, or only a raw per-file
    ``file_key`` that ``lineage`` maps to them after the first aggregation.
    """
    keys = [file_key] if file_key else ["folder", "source_dir", "file_name"]
    counts = materialize(id_place_counts(records, keys, cut=True))
    if validate:
        check_required_fields(counts)
    if lineage is not None:
        counts = lineage(counts)
    return rows_from_counts(counts)


def file_id_counts(spark: SparkSession, source: str | list[str], relative_root: str | None = None,
                   options: dict[str, str] | None = None) -> DataFrame:
    """Checkpointed per-file id counts of the landing files under ``source``, with their lineage."""
    records = scan_click_files(spark, source, schema=ID_SCHEMA, options=options)
    # Stored with their lineage, which every later use of the counts would work out again.
    return materialize(add_file_lineage(id_place_counts(records, ["file_uri"]), source, relative_root=relative_root))


def ingest_click_logs(spark: SparkSession, source: str | list[str], clean_path: str, mode: str = "overwrite",
                      relative_root: str | None = None, options: dict[str, str] | None = None) -> None:
    """Run the clean-up job: read every file under ``source`` and write the clean table.

    ``mode='overwrite'`` rebuilds the table (a rerun does not double counts);
    ``'append'`` adds the batch next to existing rows. ``options`` go to the
    file reader, for example for a bucket that is read without credentials.
    """
    rows = clean_rows_from_files(spark, source, relative_root=relative_root, options=options)
    write_clean(rows, clean_path, mode)


def clean_rows_from_files(spark: SparkSession, source: str | list[str], validate: bool = True,
                          relative_root: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Clean rows of every landing file under ``source``; per-line work is the parse only."""
    counts = file_id_counts(spark, source, relative_root, options)
    if validate:
        check_required_fields(counts)
    return rows_from_counts(counts)


# What every folder needs, and the columns of the id counts that show it.
NEEDED_FIELDS = {"ip_geo": ["_struct_ip_geo"], "query": ["_struct_query"],
                 "publisher_id": [f"_has__{place}__publisher_id" for place in PLACES]}


def load_validated_tree(spark: SparkSession, source: str, clean_path: str, refused_path: str) -> None:
    """Load a landing tree day by day, refusing every day that has a folder without a needed field.

    A day is the folder above the hour folders. All days are judged before
    anything is written, in one scan of the tree; a folder whose files hold no
    record at all lacks every field. Refused days go to their own
    table with the folders and fields that are missing; the rows of the other
    days make up the clean table.
    """
    counts = file_id_counts(spark, source)
    has = [F.max(F.array_max(F.array(*columns))).alias(name) for name, columns in NEEDED_FIELDS.items()]
    folders = landing_folders(spark, source).join(counts.groupBy("folder").agg(*has), "folder", "left")
    lacking = F.filter(F.array(*[F.when(~F.coalesce(name, F.lit(False)), F.lit(name)) for name in NEEDED_FIELDS]),
                       lambda name: name.isNotNull())
    refused = materialize(folders.select(
        folder_of("folder").alias("day_path"), F.col("folder").alias(FOLDER_COLUMN), lacking.alias("missing_fields"))
        .where(F.size("missing_fields") > 0))
    refused.write.mode("overwrite").parquet(refused_path)
    days = refused.select("day_path").distinct()
    loaded = join_small(counts.withColumn("day_path", folder_of("folder")), days, "day_path", "left_anti")
    write_clean(rows_from_counts(loaded.drop("day_path")), clean_path, "overwrite")
