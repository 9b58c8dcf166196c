"""Finding the fields of click records in the data, in place of a declared schema.

One pass over the records merges their shapes per leaf folder, so what is
shuffled is one description per folder and task. Each folder then takes every
field from the first place that has it (the record's top level, ``ip_geo``,
``query``), and the folders' kinds of value are merged into one type a field.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrends.functions.files import folder_of
from clicktrends.sources.records import JSON_OPTIONS, JSON_SPACE, PLACES

STRUCTS = PLACES[1:]

# A field's name in a schema text: in backquotes if it has odd signs.
_NAME = re.compile(r"(?:`((?:[^`]|``)*)`|([^:`]+)): ")
_PART = re.compile(r"`(?:[^`]|``)*`|[<(]|[>)]|, ")


def record_variant(line: Column | str) -> Column:
    """The line's record as a VARIANT; NULL unless the line is exactly one JSON object.

    A record that repeats a key within one object has no VARIANT form and gives NULL too.
    """
    c = F.col(line) if isinstance(line, str) else line
    is_object = F.ltrim(c, F.lit(JSON_SPACE)).startswith("{")
    parsed = F.when(is_object, F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<variant>", JSON_OPTIONS))
    # The one-element array makes Spark parse once, though the result is used twice.
    return F.get(F.transform(F.array(parsed), lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0)))), F.lit(0))


def parents(record: Column | str) -> Column:
    """The objects that hold a record's fields, one for each place; NULL where the record has none."""
    return F.array(F.col(record) if isinstance(record, str) else record,
                   *[F.try_variant_get(record, f"$.{name}", "variant") for name in STRUCTS])


def schema_fields(schema: str | None) -> list[tuple[str, str]]:
    """Names and types of the fields in the text of an object's schema, ``OBJECT<a: BIGINT, ...>``."""
    if not schema or not schema.startswith("OBJECT<"):
        return []
    fields, at = [], len("OBJECT<")
    while name := _NAME.match(schema, at):
        start, depth = name.end(), 0
        for part in _PART.finditer(schema, start):
            depth += {"<": 1, "(": 1, ">": -1, ")": -1}.get(part[0], 0)
            if depth < 0 or (depth == 0 and part[0] == ", "):
                break
        fields.append((name[2] if name[1] is None else name[1].replace("``", "`"), schema[start:part.start()]))
        at = part.end()
    return fields


def folder_fields(lines: DataFrame) -> DataFrame:
    """The merged record shape of every folder: ``folder, name, place, value_type``, one row a field.

    ``place`` is the first place where a record of the folder has the field,
    null values included; ``value_type`` is the merged type there (VOID: only
    nulls, VARIANT: values of several kinds). ``lines`` has ``file_path`` and ``line``.
    """
    records = lines.select(folder_of("file_path").alias("folder"), record_variant("line").alias("top"))
    inner = [F.try_variant_get("top", f"$.{name}", "variant").alias(name) for name in STRUCTS]
    shapes = records.select("folder", "top", *inner).groupBy("folder").agg(
        F.schema_of_variant_agg("top").alias("top"),
        *[F.schema_of_variant_agg(F.when(F.schema_of_variant(name).startswith("OBJECT"), F.col(name))).alias(name) for name in STRUCTS])

    def first_places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for shape in batch.to_dict("records"):
                found: dict[str, tuple] = {}
                for place in PLACES:
                    for name, kind in schema_fields(shape[place]):
                        if place != "top" or name not in STRUCTS:
                            found.setdefault(name, (place, kind))
                rows += [(shape["folder"], name, *where) for name, where in found.items()]
            yield pd.DataFrame(rows, columns=["folder", "name", "place", "value_type"])

    return shapes.mapInPandas(first_places, "folder string, name string, place string, value_type string")


def merged_types(fields: DataFrame) -> dict[str, str]:
    """One column type a field, wide enough for every folder's values, by name.

    BIGINT for integers of 64 bits, DOUBLE for numbers, BOOLEAN, else STRING,
    also for fields without any value.
    """
    kind = F.col("value_type")
    integer, boolean, valued = kind == "BIGINT", kind == "BOOLEAN", kind != "VOID"
    number = integer | (kind == "DOUBLE") | kind.startswith("DECIMAL")

    def only(test: Column) -> Column:
        return F.coalesce(F.min(F.when(valued, test)), F.lit(False))

    merged = fields.groupBy("name").agg(
        F.when(only(integer), "BIGINT").when(only(number), "DOUBLE").when(only(boolean), "BOOLEAN").otherwise("STRING").alias("type"))
    return {r["name"]: r["type"] for r in merged.orderBy("name").collect()}


def field_value(parent: Column, name: str, kind: str) -> Column:
    """A field of an object as a value of the given type; NULL if it is absent, null or of another type."""
    if '"' in name and "'" in name:  # no path can quote such a name
        fields = F.try_variant_get(parent, "$", "map<string,variant>")
        return F.try_variant_get(F.try_element_at(fields, F.lit(name)), "$", kind)
    quote = "'" if '"' in name else '"'
    return F.try_variant_get(parent, f"$[{quote}{name}{quote}]", kind)
