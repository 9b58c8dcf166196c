"""One detail table of all clicks with every field that any record carries.

Leaf folders differ in the fields they have and where these sit, and a field
may hold numbers in one folder and text in another. Columns and types are
found in the data by a first pass; the second one writes every line as a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrends.functions.files import folder_of
from clicktrends.operators.joins import join_small, materialize
from clicktrends.sources.inference import field_value, folder_fields, merged_types, parents, record_variant
from clicktrends.sources.records import PLACES, is_blank

# Where a row comes from, in columns of their own before the fields.
ORIGIN = ("_folder_path", "_file_path", "_line_no")


def quoted(name: str) -> Column:
    """The column of exactly this name, whatever signs it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def column_names(fields: list[str]) -> dict[str, str]:
    """A column name for every field: its own, with a number if another differs only in case."""
    taken, names = {o.lower() for o in ORIGIN}, {}
    for field in fields:
        name, n = field, 1
        while name.lower() in taken:
            n += 1
            name = f"{field}_{n}"
        taken.add(name.lower())
        names[field] = name
    return names


def write_wide_table(lines: DataFrame, path: str) -> None:
    """Write every non-blank line of ``lines`` (``file_path, line_no, line``) as a row with all fields as typed columns.

    A malformed line's fields are all NULL, as are fields that the line's
    folder lacks. A column's metadata gives its ``field``, as two fields may
    differ only in case. The folders' places are one row a folder, broadcast
    after a size check, so the lines are not shuffled and stay in the order in
    which they were read: a folder's rows lie together.
    """
    fields = materialize(folder_fields(lines))
    types = merged_types(fields)
    names = column_names(list(types))
    place = F.array_position(F.array(*map(F.lit, PLACES)), F.col("place")).cast("int") - 1
    places = F.array(*[F.max(F.when(F.col("name") == field, place)) for field in types]).alias("places")
    rows = (lines.where(~is_blank("line"))
            .select(folder_of("file_path").alias("folder"), "file_path", "line_no", record_variant("line").alias("record"))
            .withColumn("parents", parents("record")).drop("record"))
    placed = join_small(rows, fields.groupBy("folder").agg(places), "folder", "left")
    columns = [field_value(F.get("parents", F.get("places", F.lit(i))), field, kind).alias(names[field], metadata={"field": field})
               for i, (field, kind) in enumerate(types.items())]
    origin = [F.col(c).alias(o) for c, o in zip(("folder", "file_path", "line_no"), ORIGIN, strict=True)]
    placed.select(*origin, *columns).write.parquet(path)


def wide_table_figures(spark: SparkSession, path: str) -> DataFrame:
    """Per folder and field of a stored wide table: its type, the folder's clicks, values and distinct values.

    Rows are counted by value before by folder, so a folder with a large part
    of all clicks is spread over many tasks. Long values count by their digest.
    """
    table = spark.read.parquet(path)
    fields = [f for f in table.schema.fields if "field" in f.metadata]

    def text(f) -> Column:
        value = quoted(f.name)
        written = (value + 0.0 if f.dataType.typeName() == "double" else value).cast("string")  # 0.0 and -0.0 are equal
        return F.when(F.length(written) > 60, F.sha2(written, 256)).otherwise(written)

    cells = F.array(*[F.struct(F.lit(i).alias("i"), text(f).alias("value")) for i, f in enumerate(fields)])
    if not fields:
        cells = F.array().cast("array<struct<i:int,value:string>>")
    values = (table.select(F.col(ORIGIN[0]).alias("folder_path"), F.explode(cells).alias("cell"))
              .groupBy("folder_path", "cell.i", "cell.value").agg(F.count(F.lit(1)).alias("n")))

    def listed(texts: list[str]) -> Column:
        return F.get(F.array(*map(F.lit, texts)).cast("array<string>"), F.col("i"))

    return values.groupBy("folder_path", "i").agg(
        F.sum("n").cast("bigint").alias("clicks"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("filled"),
        F.count("value").alias("distinct_values")).select(
        "folder_path", listed([f.metadata["field"] for f in fields]).alias("column_name"),
        listed([f.dataType.simpleString().upper() for f in fields]).alias("column_type"), "clicks", "filled", "distinct_values")
