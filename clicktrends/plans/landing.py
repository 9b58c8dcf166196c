"""Checks and reports over the landing lines, before or beside the clean-up job.

These work on a table of raw lines (``file_path``, ``line_no``, ``line``), the
form in which the landing objects are kept for auditing; the clean-up job
itself reads the files (``clicktrends.plans.ingest``) with the same parsing
rules. Aggregating reports first count clicks per file and per id text found
at each place, then apply the per-folder place rule to those counts, so the
lines are read once and only small counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrends.functions.files import (
    day_of,
    file_name_of,
    file_time,
    folder_of,
    hour_of,
    hours_between,
    minute_label,
    source_dir_of,
)
from clicktrends.functions.ids import clean_publisher_id, id_outcome
from clicktrends.operators.joins import materialize
from clicktrends.operators.schema import place_flags, place_values, resolve_places
from clicktrends.operators.sketches import hash_sample
from clicktrends.plans.ingest import clean_rows, resolved_id_counts
from clicktrends.sources.clean_table import CLEAN_COLUMNS
from clicktrends.sources.inference import record_variant
from clicktrends.sources.records import (
    COST_SCHEMA,
    COUNTRY_SCHEMA,
    DEVICE_SCHEMA,
    ID_SCHEMA,
    JSON_OPTIONS,
    PLACES,
    RECORD_SCHEMA,
    is_blank,
    is_json_object,
    parse_lines,
    variant_text,
    with_lineage,
)

# The flat click columns with their JSON types. A VARIANT reads text and numbers alike.
FLAT_COLUMNS = {
    "click_id": "BIGINT", "ts": "STRING", "session": "STRING", "cost_micros": "BIGINT",
    "publisher_id": "VARIANT", "ip": "STRING", "country": "VARIANT", "region": "STRING",
    "city": "STRING", "lat": "DOUBLE", "lon": "DOUBLE", "ad_id": "STRING", "campaign_id": "BIGINT",
    "keyword": "STRING", "device": "STRING", "user_agent": "STRING", "referrer": "STRING",
}


def clicks(lines: DataFrame, schema: T.StructType = RECORD_SCHEMA, lineage: bool = True) -> DataFrame:
    """Parsed non-blank lines: each one is a click, malformed ones included.

    Pass the narrowest schema that holds the fields used: the parser then
    skips everything else without converting it. Aggregating reports pass
    ``lineage=False`` and add the folder and name per file after counting.
    """
    return parse_lines(lines, schema=schema, lineage=lineage).where(~F.col("is_blank"))


def file_name_times(lines: DataFrame) -> DataFrame:
    """Per object: its file name, time from the name, minute label and day."""
    files = lines.select("file_path").distinct()
    ts = file_time(file_name_of("file_path"))
    return files.select("file_path", file_name_of("file_path").alias("file_name"), ts.alias("file_ts"),
                        minute_label(ts).alias("minute_label"), day_of(ts).alias("click_date"))


def undated_files(lines: DataFrame) -> DataFrame:
    """Objects whose names carry no usable time, with their clicks (NULL-day clicks)."""
    per_file = lines.groupBy("file_path").agg(
        F.count(F.when(~is_blank("line"), F.lit(1))).cast("bigint").alias("clicks"))
    name = file_name_of("file_path")
    return (per_file.where(file_time(name).isNull())
            .select("file_path", name.alias("file_name"), "clicks"))


def _malformed(line: Column | str) -> Column:
    return ~is_blank(line) & ~is_json_object(line)


def malformed_lines_per_file(lines: DataFrame) -> DataFrame:
    """Per object with any malformed or blank line: their counts and its clicks."""
    blank = is_blank("line")
    per_file = lines.groupBy("file_path").agg(
        F.count(F.when(_malformed("line"), F.lit(1))).cast("bigint").alias("malformed"),
        F.count(F.when(blank, F.lit(1))).cast("bigint").alias("blank"),
        F.count(F.when(~blank, F.lit(1))).cast("bigint").alias("clicks"))
    return per_file.where((F.col("malformed") > 0) | (F.col("blank") > 0))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line that is not one JSON object, with its place of origin."""
    return lines.where(_malformed("line")).select("file_path", "line_no", "line")


def clean_rows_from_lines(lines: DataFrame) -> DataFrame:
    """The clean table's rows computed from the lines table, without staging files."""
    return clean_rows(clicks(lines, ID_SCHEMA, lineage=False), validate=False, file_key="file_path",
                      lineage=with_lineage).select(*CLEAN_COLUMNS)


def _raw_ids(lines: DataFrame) -> DataFrame:
    """Clicks per folder, file and raw id (uncut text, NULL when absent or malformed)."""
    return resolved_id_counts(clicks(lines, ID_SCHEMA, lineage=False), ["file_path"], cut=False,
                              validate=False, lineage=with_lineage)


def normalize_publisher_ids(lines: DataFrame) -> DataFrame:
    """Every raw id seen (NULL included) with its clean id and clicks."""
    raw = _raw_ids(lines).groupBy(F.col("publisher_id").alias("raw_id")).agg(
        F.sum("clicks").cast("bigint").alias("clicks"))
    return raw.select("raw_id", clean_publisher_id("raw_id").alias("clean_id"), "clicks")


def hourly_publisher_clicks(lines: DataFrame) -> DataFrame:
    """Clicks per clean id and hour of file time (undated files form the NULL hour)."""
    raw = _raw_ids(lines)
    return (raw.select(clean_publisher_id("publisher_id").alias("publisher_id"),
                       hour_of(file_time("file_name")).alias("hour"), "clicks")
            .groupBy("publisher_id", "hour").agg(F.sum("clicks").cast("bigint").alias("clicks")))


def id_quality_summary(lines: DataFrame) -> DataFrame:
    """Clicks and distinct clean ids per day and cleaning outcome."""
    raw = _raw_ids(lines)
    clean = clean_publisher_id("publisher_id")
    tagged = raw.select(day_of(file_time("file_name")).alias("click_date"),
                        id_outcome("publisher_id", clean).alias("outcome"),
                        clean.alias("clean_id"), "clicks")
    return tagged.groupBy("click_date", "outcome").agg(
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.countDistinct("clean_id").cast("bigint").alias("publishers"))


def country_daily_clicks(lines: DataFrame) -> DataFrame:
    """Clicks per day and country, the country taken by the folder's clash rule."""
    fields = {"country": PLACES}
    narrow = clicks(lines, COUNTRY_SCHEMA, lineage=False).select("file_path", *place_values(fields, variant_text))
    counts = with_lineage(materialize(narrow.groupBy(*narrow.columns).agg(F.count(F.lit(1)).alias("clicks"))))
    resolved = resolve_places(counts, place_flags(counts, "folder", fields), "folder", fields)
    return (resolved.select(day_of(file_time("file_name")).alias("click_date"), "country", "clicks")
            .groupBy("click_date", "country").agg(F.sum("clicks").cast("bigint").alias("clicks")))


def publisher_cost_daily(lines: DataFrame) -> DataFrame:
    """Clicks and click cost (sum of ``cost_micros``) per clean publisher id and file day.

    The spend side of the top-five report: the id follows the clean-up rules
    (per-folder place, cleaning, malformed lines as 'null'); clicks without a
    cost add nothing to the cost.
    """
    raw = resolved_id_counts(clicks(lines, COST_SCHEMA, lineage=False), ["file_path"], cut=True,
                             validate=False, lineage=with_lineage, sums=("cost_micros",))
    return (raw.select(clean_publisher_id("publisher_id").alias("publisher_id"),
                       day_of(file_time("file_name")).alias("click_date"), "clicks", "cost_micros")
            .groupBy("publisher_id", "click_date")
            .agg(F.sum("clicks").cast("bigint").alias("clicks"),
                 F.coalesce(F.sum("cost_micros"), F.lit(0)).cast("bigint").alias("cost_micros")))


def device_mix_per_publisher(lines: DataFrame) -> DataFrame:
    """Clicks per clean publisher id and device, the device's case folded ('Mobile' = 'mobile').

    Ids follow the clean-up rules; a click without a device (or a malformed
    line) has a NULL device.
    """
    recs = clicks(lines, DEVICE_SCHEMA, lineage=False).withColumn(
        "device", F.lower(F.col("query").getField("device")))
    raw = resolved_id_counts(recs, ["file_path", "device"], cut=True, validate=False, lineage=with_lineage)
    return (raw.select(clean_publisher_id("publisher_id").alias("publisher_id"), "device", "clicks")
            .groupBy("publisher_id", "device").agg(F.sum("clicks").cast("bigint").alias("clicks")))


_COUNTRIES = "ip_geo STRUCT<country: STRING>, query STRUCT<country: STRING>"


def country_mismatch_daily(lines: DataFrame) -> DataFrame:
    """Per file day: records whose IP country and query country can be compared, and how many differ.

    Countries compare case-insensitively ('IN' = 'in'); a record counts as
    compared when both countries are present. A high share of mismatches is a
    signal of proxied or fraudulent traffic.
    """
    valid = lines.where(is_json_object("line"))
    r = F.from_json("line", _COUNTRIES, JSON_OPTIONS)
    pairs = valid.select("file_path", F.lower(r.getField("ip_geo").getField("country")).alias("geo"),
                         F.lower(r.getField("query").getField("country")).alias("qry"))
    both = F.col("geo").isNotNull() & F.col("qry").isNotNull()
    per_file = pairs.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(both, F.lit(1))).alias("compared"),
        F.count(F.when(both & (F.col("geo") != F.col("qry")), F.lit(1))).alias("mismatched"))
    day = day_of(file_time(file_name_of("file_path")))
    return (per_file.groupBy(day.alias("click_date"))
            .agg(F.sum("records").cast("bigint").alias("records"),
                 F.sum("compared").cast("bigint").alias("compared"),
                 F.sum("mismatched").cast("bigint").alias("mismatched"))
            .withColumn("mismatch_share",
                        F.when(F.col("compared") > 0, F.col("mismatched") / F.col("compared")).cast("double")))


# Record time stamps: 'yyyy-MM-ddTHH:mm:ss.SSSZ', UTC.
RECORD_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:[0-5]\d\.\d{3}Z\z"


def record_time(ts: Column | str) -> Column:
    """A record's ts text as a zone-free UTC time; NULL if missing or not in the format.

    One pattern check, then fixed-position parts; impossible dates give NULL.
    """
    c = F.col(ts) if isinstance(ts, str) else ts

    def part(start: int, length: int, kind: str = "int") -> Column:
        return F.substring(c, start, length).try_cast(kind)

    value = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                     part(18, 6, "decimal(8,6)"))
    return F.when(c.rlike(RECORD_TS_PATTERN), value)


def late_records_per_day(lines: DataFrame, late_after_hours: float = 1.0) -> DataFrame:
    """Per file day: valid records, those more than an hour older than the file, and the worst lag.

    The record's ts is parsed once per line and the file time once per line
    from its name; undated files are dropped after aggregation, so no
    expression is evaluated twice.
    """
    valid = lines.where(is_json_object("line"))
    texts = valid.select("file_path", F.from_json("line", "ts STRING").getField("ts").alias("ts_text"))
    timed = texts.select(file_time(file_name_of("file_path")).alias("file_ts"),
                         record_time("ts_text").alias("rec_ts"))
    lag_hours = hours_between("rec_ts", "file_ts")
    late = lag_hours > F.lit(late_after_hours)
    per_day = (timed.groupBy(day_of("file_ts").alias("click_date"))
               .agg(F.count(F.lit(1)).cast("bigint").alias("records"),
                    F.count(F.when(late, F.lit(1))).cast("bigint").alias("late"),
                    F.max(F.when(late, lag_hours)).cast("double").alias("max_lag_hours")))
    return per_day.where(F.col("click_date").isNotNull())


def repeated_click_records(lines: DataFrame) -> DataFrame:
    """Click ids found on two or more lines: copies, objects, and whether all copies are identical.

    Counted per click id and object first, then per click id; only digests of
    the texts are shuffled, and no id's lines are gathered in one place.
    """
    ids = (lines.where(is_json_object("line"))
           .select("file_path", F.sha2("line", 256).alias("digest"),
                   F.from_json("line", "click_id BIGINT").getField("click_id").alias("click_id"))
           .where(F.col("click_id").isNotNull()))
    per_object = ids.groupBy("click_id", "file_path").agg(
        F.count(F.lit(1)).alias("copies"), F.min("digest").alias("least"), F.max("digest").alias("most"))
    return per_object.groupBy("click_id").agg(
        F.sum("copies").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("objects"),
        (F.min("least") == F.max("most")).alias("identical")).where(F.col("copies") >= 2)


def kind_of_schema(schema: Column) -> Column:
    """Kind of a JSON value from its variant schema: null, boolean, integer, decimal, text, object, array."""
    return (F.when(schema == "VOID", F.lit("null"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | schema.rlike(r"^DECIMAL\(\d+,0\)$"),
                  F.lit("integer"))
            .when(schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT"), F.lit("decimal"))
            .otherwise(F.lit("text")))


# Nesting levels expanded in one pass of the field catalog; deeper objects
# (rare) are expanded by a further pass starting from them.
INLINE_DEPTH = 3


def _catalog_pass(frontier: DataFrame, depth: int) -> DataFrame:
    """Field paths and kinds of ``frontier`` (prefix, o0: a JSON object) down to ``depth`` levels.

    Each level is a lateral ``variant_explode`` of the objects found one level
    up, all in one plan. An entry is emitted on the first row of its
    descendants only, so every (record, path) counts once. Each row holds its
    ``items`` and, in ``deeper``, the object found at the last level (each such
    object sits on exactly one row) for a further pass.
    """
    spark = frontier.sparkSession
    cur = frontier.withColumn("path_prev", F.col("prefix"))
    cols = list(cur.columns)
    for i in range(depth):
        explode = spark.tvf.variant_explode if i == 0 else spark.tvf.variant_explode_outer
        cur = cur.lateralJoin(explode(F.col(f"o{i}").outer()))
        sep = F.lit("") if i == 0 else F.lit(".")
        path = F.concat(F.col("path_prev") if i == 0 else F.col(f"path{i - 1}"), sep, F.col("key"))
        cur = cur.select(*cols, F.col("pos").alias(f"pos{i}"), F.col("key").alias(f"k{i}"),
                         path.alias(f"path{i}"), F.schema_of_variant("value").alias(f"s{i}"),
                         F.col("value").alias(f"x{i}"))
        cur = cur.withColumn(f"o{i + 1}", F.when(F.col(f"s{i}").startswith("OBJECT"), F.col(f"x{i}")))
        cols = [c for c in cur.columns if c != f"x{i}"]
        cur = cur.select(*cols)
    items = []
    for i in range(depth):
        first = F.lit(True)
        for j in range(i + 1, depth):
            first = first & (F.col(f"pos{j}").isNull() | (F.col(f"pos{j}") == 0))
        items.append(F.when(first & F.col(f"k{i}").isNotNull(),
                            F.struct(F.col(f"path{i}").alias("field_path"),
                                     kind_of_schema(F.col(f"s{i}")).alias("kind"))))
    last = depth - 1
    return cur.select(F.array(*items).alias("items"), F.col(f"o{depth}").alias("deeper"),
                      F.concat(F.col(f"path{last}"), F.lit(".")).alias("deeper_prefix"))


def inferred_field_catalog(lines: DataFrame) -> DataFrame:
    """Every field path of the JSON-object lines with the kinds of value seen and how often.

    One pass expands each record to :data:`INLINE_DEPTH` levels and counts
    (path, kind) with partial aggregation; only if some object sits deeper does
    a further pass continue from those objects.
    """
    # A variant drops the zero of 52.0; one more digit keeps such numbers apart from integers.
    told_apart = F.regexp_replace("line", r"(\d\.\d+)(?=\s*[,}\]])", "$15")
    # As an array's only element, the changed text and its record are each worked out once.
    record = F.transform(F.array(told_apart), record_variant)
    frontier = lines.select(F.lit("").alias("prefix"), F.get(record, F.lit(0)).alias("o0"))
    parts = []
    while True:
        rows = _catalog_pass(frontier, INLINE_DEPTH)
        entries = rows.select(F.explode("items").alias("e"), F.col("deeper").isNotNull().alias("_deeper"))
        counts = materialize(entries.where(F.col("e").isNotNull()).groupBy("e.field_path", "e.kind").agg(
            F.count(F.lit(1)).cast("bigint").alias("records"),
            F.max("_deeper").alias("_deeper")))
        parts.append(counts.select("field_path", "kind", "records"))
        if not counts.where(F.col("_deeper")).take(1):
            break
        frontier = (rows.where(F.col("deeper").isNotNull())
                    .select(F.col("deeper_prefix").alias("prefix"), F.col("deeper").alias("o0")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def in_all_places(types: dict[str, str], top: str = "") -> T.StructType:
    """A record schema that looks for every field in each place; ``top`` adds fields of the top level only."""
    fields = ", ".join(f"{name} {kind}" for name, kind in types.items())
    return T.StructType.fromDDL(f"{top}{fields}, ip_geo STRUCT<{fields}>, query STRUCT<{fields}>")


def folder_places(lines: DataFrame, names: list[str]) -> DataFrame:
    """Per ``folder`` (whole path), the places where some record has each field, null values included."""
    fields = dict.fromkeys(names, PLACES)
    recs = parse_lines(lines, schema=in_all_places(dict.fromkeys(names, "VARIANT")), lineage=False)
    per_file = place_flags(recs.select("file_path", *place_values(fields, variant_text)), "file_path", fields)
    return place_flags(per_file.withColumn("folder", folder_of("file_path")), "folder", fields)


def flatten_click_structs(lines: DataFrame) -> DataFrame:
    """One flat row per click line, every field taken from its folder's first place that has it.

    A first pass finds the places of each folder, counted per file before per
    folder. That table has one row per folder and is broadcast once its size is
    checked, so the lines themselves are not shuffled.
    """
    fields = dict.fromkeys(FLAT_COLUMNS, PLACES)
    recs = clicks(lines, in_all_places(FLAT_COLUMNS), lineage=False)
    narrow = recs.select("file_path", "line_no", folder_of("file_path").alias("folder"),
                         *place_values(fields, lambda value: value))
    flat = resolve_places(narrow, folder_places(lines, list(FLAT_COLUMNS)), "folder", fields)
    return flat.select("file_path", "line_no", *[
        variant_text(name).alias(name) if kind == "VARIANT" else name for name, kind in FLAT_COLUMNS.items()])


def folder_column_resolution(lines: DataFrame) -> DataFrame:
    """Per leaf folder and field name: the place the flat column comes from, and how many places have it.

    Keys come from a streaming parse of each object line into a map (nested
    objects stay text), and the two struct texts are parsed the same way.
    """
    valid = lines.where(is_json_object("line"))
    m = F.from_json("line", "map<string,string>", JSON_OPTIONS)
    top = valid.select(source_dir_of("file_path").alias("source_dir"), m.alias("m"))
    nested = F.create_map(
        F.lit("top"), F.map_keys("m"),
        F.lit("ip_geo"), F.map_keys(F.from_json(F.element_at("m", F.lit("ip_geo")), "map<string,string>")),
        F.lit("query"), F.map_keys(F.from_json(F.element_at("m", F.lit("query")), "map<string,string>")))
    per_place = top.select("source_dir", F.explode(nested).alias("place", "names"))
    found = (per_place.select("source_dir", "place", F.explode("names").alias("column_name"))
             .where((F.col("place") != "top") | ~F.col("column_name").isin("ip_geo", "query"))
             .distinct())
    order = F.when(F.col("place") == "top", 0).when(F.col("place") == "ip_geo", 1).otherwise(2)
    return (found.groupBy("source_dir", "column_name")
            .agg(F.min_by("place", order).alias("place"),
                 F.count(F.lit(1)).cast("int").alias("clashes")))


def sampled_daily_totals(lines: DataFrame, fraction: float = 0.1, seed: int = 20240501) -> DataFrame:
    """Daily clicks estimated from a seeded Bernoulli sample of the lines.

    Needs no JSON parsing at all: a click is a non-blank line, and its day
    comes from the file name, worked out once per file after counting.
    """
    kept = hash_sample(lines.where(~is_blank("line")), ["file_path", "line_no"], fraction, seed)
    per_file = kept.groupBy("file_path").agg(F.count(F.lit(1)).alias("kept"))
    day = day_of(file_time(file_name_of("file_path")))
    return (per_file.groupBy(day.alias("click_date"))
            .agg((F.sum("kept") / F.lit(fraction)).cast("double").alias("clicks_est")))
