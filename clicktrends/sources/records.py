"""Click records: the JSON-lines landing files and the same lines as a table.

One record is one click. Records have a top level and two structs, ``ip_geo``
and ``query``. Some fields move between places from folder to folder (the
publisher id sits at the top level in some folders, inside ``query`` in most),
and some names exist in two places (``ip_geo.country`` and ``query.country``).

The schema is declared here: finding it in the data is a full extra pass (see
:mod:`clicktrends.sources.inference` for jobs that need every field). Fields whose place can move
are declared as VARIANT. A variant keeps the difference between a key that is
present with a JSON null (a variant null) and a key that is absent (SQL NULL),
which is what the per-folder clash rule needs, and it reads JSON numbers and
text alike, so an id written as ``417`` becomes the text '417'. All other
fields are typed, and the JSON parser skips the fields a query does not use.

Malformed lines are kept (PERMISSIVE mode): every field is NULL and
``_corrupt_record`` holds the line's text. Blank lines are skipped by the file
reader; on the lines table they are recognised with :func:`is_blank`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrends.functions.files import decoded_path, file_name_of, folder_of, relative_to, source_dir_of
from clicktrends.operators.joins import join_small, materialize
from clicktrends.session import share_file_listing

CORRUPT = "_corrupt_record"

# Places a field can live in, in clash order: the top level first, then the structs.
PLACES = ("top", "ip_geo", "query")

_V = T.VariantType()

GEO_SCHEMA = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("country", _V),
    T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("publisher_id", _V),
])

QUERY_SCHEMA = T.StructType([
    T.StructField("publisher_id", _V),
    T.StructField("ad_id", T.StringType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("country", _V),
    T.StructField("device", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("referrer", T.StringType()),
])

RECORD_SCHEMA = T.StructType([
    T.StructField("click_id", T.LongType()),
    T.StructField("ts", T.StringType()),
    T.StructField("session", T.StringType()),
    T.StructField("cost_micros", T.LongType()),
    T.StructField("publisher_id", _V),
    T.StructField("country", _V),
    T.StructField("ip_geo", GEO_SCHEMA),
    T.StructField("query", QUERY_SCHEMA),
    T.StructField(CORRUPT, T.StringType()),
])



def narrow_schema(paths: list[str], schema: T.StructType = RECORD_SCHEMA) -> T.StructType:
    """The record schema cut down to the given fields ('name' or 'struct.name').

    The JSON parser skips every field outside the schema without converting
    it, and Spark does not prune nested JSON fields by itself, so jobs declare
    only what they read. Structs keep their own presence (a record with
    ``ip_geo`` but none of the listed children still has a non-null struct).
    """
    keep: dict[str, list[str] | None] = {}
    for p in paths:
        top, _, child = p.partition(".")
        if child:
            keep.setdefault(top, [])
            if keep[top] is not None:
                keep[top].append(child)
        else:
            keep[top] = None
    fields = []
    for f in schema.fields:
        if f.name not in keep:
            continue
        children = keep[f.name]
        if children is None or not isinstance(f.dataType, T.StructType):
            fields.append(f)
        else:
            sub = [c for c in f.dataType.fields if c.name in children]
            fields.append(T.StructField(f.name, T.StructType(sub), f.nullable))
    return T.StructType(fields)


# Where the publisher id may sit: what the clean-up job reads of a record.
ID_SCHEMA = narrow_schema(["publisher_id", "ip_geo.publisher_id", "query.publisher_id"])
# The id places plus the click's cost.
COST_SCHEMA = narrow_schema(["publisher_id", "ip_geo.publisher_id", "query.publisher_id", "cost_micros"])
# The id places plus the query's device.
DEVICE_SCHEMA = narrow_schema(["publisher_id", "ip_geo.publisher_id", "query.publisher_id", "query.device"])
# Where the country may sit.
COUNTRY_SCHEMA = narrow_schema(["country", "ip_geo.country", "query.country"])

# Strict JSON: no single quotes and no NaN/Infinity, so such lines count as malformed.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# JSON white space: a line of only these holds no record and is skipped.
JSON_SPACE = " \t\r\n"


def is_blank(line: Column | str) -> Column:
    """True for lines that hold no record at all (empty or white space only)."""
    c = F.col(line) if isinstance(line, str) else line
    # Trimmed from the left, a line with text is looked at no further than its first sign.
    return F.ltrim(c, F.lit(JSON_SPACE)) == ""


def with_lineage(df: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Add ``folder`` (the whole path above the file), ``source_dir`` (its last two parts) and ``file_name``."""
    return (df.withColumn("folder", folder_of(path_col))
              .withColumn("source_dir", source_dir_of(path_col))
              .withColumn("file_name", file_name_of(path_col)))


def scan_click_files(spark: SparkSession, root: str | list[str], schema: T.StructType = RECORD_SCHEMA,
                     options: dict[str, str] | None = None) -> DataFrame:
    """Scan every JSON-lines file under ``root`` (any depth) in one pass.

    Works on any Hadoop file system URI. ``options`` go to the reader, such as
    :data:`ANONYMOUS_S3_OPTIONS` for a public bucket. ``root`` may also be a
    list of files or folders (an incremental batch). Adds only ``file_uri``, the file's URI as Spark
    reports it: jobs that aggregate group by it and derive the file's folder
    and name once per group with :func:`add_file_lineage`.
    """
    return text_records(_read_text(spark, root, options), schema)


def _read_text(spark: SparkSession, root: str | list[str], options: dict[str, str] | None) -> DataFrame:
    share_file_listing(spark)
    return spark.read.option("recursiveFileLookup", "true").options(**(options or {})).text(root)


def text_records(text: DataFrame, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Records of a text file source, batch or stream, with ``line`` and the raw ``file_uri``; blank lines are left out."""
    lines = text.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_uri"))
    return parse_lines(lines.where(~is_blank("line")), schema=schema, lineage=False).drop("is_blank")


def add_file_lineage(df: DataFrame, root: str | list[str] | None, uri_col: str = "file_uri",
                     relative_root: str | None = None) -> DataFrame:
    """Replace a file URI column by ``file_path`` (decoded, relative to the root),
    ``source_dir`` and ``file_name``."""
    base = relative_root if relative_root is not None else (root if isinstance(root, str) else None)
    full = decoded_path(F.col(uri_col))
    path = relative_to(full, base) if base else full
    return with_lineage(df.withColumn("file_path", path).drop(uri_col))


def read_click_files(spark: SparkSession, root: str | list[str],
                     schema: T.StructType = RECORD_SCHEMA, relative_root: str | None = None,
                     options: dict[str, str] | None = None) -> DataFrame:
    """:func:`scan_click_files` with ``file_path``, ``source_dir`` and ``file_name`` on every row."""
    return add_file_lineage(scan_click_files(spark, root, schema, options), root, relative_root=relative_root)


def parse_lines(lines: DataFrame, line_col: str = "line",
                schema: T.StructType = RECORD_SCHEMA, lineage: bool = True) -> DataFrame:
    """Parse a table of JSON lines with the same schema and rules as the file reader.

    Keeps the table's columns, adds the record fields, ``is_blank`` and (with
    ``lineage``) the folder and name of ``file_path``. Aggregating jobs pass
    ``lineage=False`` and derive them per file after counting.
    """
    rec = strict_record(line_col, T.StructType([f for f in schema.fields if f.name != CORRUPT]))
    parsed = lines.select("*", is_blank(line_col).alias("is_blank"), rec.alias("_rec"))
    malformed = F.when(F.col("_rec").isNull() & ~F.col("is_blank"), F.col(line_col))
    fields = [(malformed if f.name == CORRUPT else F.col("_rec").getField(f.name)).alias(f.name) for f in schema.fields]
    keep = [F.col(c) for c in parsed.columns if c != "_rec"]
    out = parsed.select(*keep, *fields)
    return with_lineage(out) if lineage else out


def variant_text(v: Column | str) -> Column:
    """A variant scalar as text: strings as they are, numbers as decimal text.

    A JSON null or an absent field gives NULL.
    """
    c = F.col(v) if isinstance(v, str) else v
    return F.when(~F.is_variant_null(c), c.cast("string"))


def present(v: Column | str) -> Column:
    """True when the key exists in the record, even with a JSON null value."""
    c = F.col(v) if isinstance(v, str) else v
    return c.isNotNull()


def place_column(place: str, name: str) -> Column:
    """The column of field ``name`` in ``place`` ('top', 'ip_geo' or 'query')."""
    return F.col(name) if place == "top" else F.col(place).getField(name)


def strict_record(line: Column | str, schema: T.StructType) -> Column:
    """The line's record, NULL unless the line is exactly one JSON object.

    Read as the only element of an array, a line with a second object or other
    text after the first does not pass, as it would on its own.
    """
    c = F.col(line) if isinstance(line, str) else line
    records = F.from_json(F.concat(F.lit("["), c, F.lit("]")), T.ArrayType(schema), JSON_OPTIONS)
    # As an array's only element, the parsed line is used twice but worked out once.
    return F.get(F.transform(F.array(records), lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0)))), F.lit(0))


def is_json_object(line: Column | str) -> Column:
    """True when the line is exactly one JSON object; repeated keys are accepted."""
    return strict_record(line, T.StructType([T.StructField("ts", T.StringType())])).isNotNull()


def has_top_field(line: Column | str, name: str) -> Column:
    """True when the line is exactly one JSON object with this key at its top level, null or not."""
    c = F.col(line) if isinstance(line, str) else line
    maps = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<map<string,string>>", JSON_OPTIONS)
    keys = F.map_keys(F.get(maps, F.lit(0)))
    return F.coalesce((F.size(maps) == 1) & F.array_contains(keys, name), F.lit(False))


# Options for reading a public S3 prefix without credentials (needs the
# hadoop-aws module on the classpath). File-source options that start with
# "fs." reach the Hadoop configuration of that read only.
ANONYMOUS_S3_OPTIONS = {
    "fs.s3a.aws.credentials.provider": "org.apache.hadoop.fs.s3a.AnonymousAWSCredentialsProvider",
}


def read_lines(spark: SparkSession, root: str | list[str], relative_root: str | None = None,
               lineage: bool = True, options: dict[str, str] | None = None) -> DataFrame:
    """Every physical line of every file under ``root`` (any depth), blank ones included.

    Columns: ``line``, ``_block`` (start of the file split) and, with
    ``lineage``, ``file_path`` (relative to the root), ``source_dir`` and
    ``file_name``; without it the raw ``file_uri``, for jobs that count per
    file first and add the lineage with :func:`add_file_lineage`.
    """
    df = _read_text(spark, root, options).withColumnRenamed("value", "line")
    raw = df.select("line", F.col("_metadata.file_path").alias("file_uri"),
                    F.col("_metadata.file_block_start").alias("_block"))
    return add_file_lineage(raw, root, relative_root=relative_root) if lineage else raw


def landing_folders(spark: SparkSession, root: str) -> DataFrame:
    """Every ``folder`` under ``root`` with a file of at least one byte; no file's content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return add_file_lineage(files.select(F.col("_metadata.file_path").alias("file_uri")), root).select("folder").distinct()


def number_lines(lines: DataFrame, root: str | None = None) -> DataFrame:
    """Add ``line_no`` (1-based, per file) to :func:`read_lines` output.

    Rows without lineage get it too, worked out once for each split of a file
    under ``root`` and not for each line.

    A large file is read in several splits. Rows of one split are contiguous
    within a task and keep their order, so a line's number is the number of
    lines in the file's earlier splits plus its position in its split. The
    split sizes are one row per split, so the offsets table is small and is
    broadcast once its size is checked; the lines themselves are then not
    shuffled. The input must be a plain scan with one row for each line
    (positions come from row order within tasks); its columns may already be
    parsed from the line. It is stored once and both passes read that copy, so the
    splits stay the same whatever happens to the cluster between them.
    """
    file = "file_uri" if "file_uri" in lines.columns else "file_path"
    tagged = materialize(lines.withColumn("_row", F.monotonically_increasing_id()))
    splits = tagged.groupBy(file, "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy(file).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    offsets = splits.select(file, "_block", (before - F.col("_first") + 1).alias("_offset"))
    if file == "file_uri":
        offsets = add_file_lineage(offsets.withColumn("_uri", F.col(file)), root, "_uri")
    numbered = join_small(tagged, offsets, [file, "_block"])
    line_no = (F.col("_offset") + F.col("_row")).cast("int")
    return numbered.withColumn("line_no", line_no).drop("file_uri", "_row", "_block", "_offset")
