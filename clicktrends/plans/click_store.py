"""A store of raw clicks that is searched by publisher without reading all of it.

Every line is kept with its clean publisher id. Lines of one publisher lie in
few files, sorted by id, and Parquet keeps the range and a Bloom filter of the
ids in each block of rows, so that a search for a few ids skips most blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrends.functions.files import day_of, file_name_of, file_time, folder_of
from clicktrends.functions.ids import clean_publisher_id, cut_long_id
from clicktrends.operators.joins import keep_listed
from clicktrends.operators.schema import place_values, resolve_places
from clicktrends.plans.ingest import ID_FIELDS
from clicktrends.plans.landing import folder_places
from clicktrends.sources.records import ID_SCHEMA, is_blank, parse_lines, variant_text

# Bytes in a block of rows, the least that a search reads, and distinct ids that its Bloom filter is made for.
BLOCK_BYTES = 8 << 20
BLOCK_IDS = 20_000


def write_click_store(lines: DataFrame, path: str) -> None:
    """Store every non-blank line with its clean ``publisher_id`` and ``click_date``, both by the clean table's rules.

    Rows are dealt out by publisher; adaptive execution splits the part of a
    publisher with very many clicks over several tasks and files.
    """
    recs = parse_lines(lines.where(~is_blank("line")), schema=ID_SCHEMA, lineage=False)
    narrow = recs.select("file_path", "line_no", "line", folder_of("file_path").alias("folder"),
                         *place_values(ID_FIELDS, lambda value: cut_long_id(variant_text(value))))
    placed = resolve_places(narrow, folder_places(lines, list(ID_FIELDS)), "folder", ID_FIELDS)
    clicks = placed.select(clean_publisher_id("publisher_id").alias("publisher_id"),
                           day_of(file_time(file_name_of("file_path"))).alias("click_date"), "file_path", "line_no", "line")
    (clicks.hint("rebalance", "publisher_id").sortWithinPartitions("publisher_id", "file_path", "line_no").write
     .option("parquet.block.size", BLOCK_BYTES).option("parquet.bloom.filter.enabled#publisher_id", "true")
     .option("parquet.bloom.filter.expected.ndv#publisher_id", BLOCK_IDS).parquet(path))


def evidence(spark: SparkSession, path: str, watched: DataFrame, list_name: str) -> DataFrame:
    """Every stored line of the publishers on one list, matched as exact text."""
    listed = watched.where(F.col("list_name") == list_name).select("publisher_id")
    return keep_listed(spark.read.parquet(path), "publisher_id", listed)
