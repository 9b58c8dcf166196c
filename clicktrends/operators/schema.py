"""Choosing, folder by folder, which place of a record a field is taken from.

A field can sit at the top level of a record, in ``ip_geo`` or in ``query``.
All records of a folder take it from the first place where any of them has it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrends.operators.joins import join_small
from clicktrends.sources.records import place_column, present


def _flag(place: str, name: str) -> str:
    return f"_has__{place}__{name}"


def value_name(place: str, name: str) -> str:
    """The column that holds a field's value in one place until the folder's place is chosen."""
    return f"_val__{place}__{name}"


def place_values(fields: dict[str, tuple[str, ...]], to_value) -> list[Column]:
    """Per-row presence flag and value of every (place, name) candidate.

    ``to_value`` turns the raw field column into the value kept (for VARIANT
    fields, usually their text).
    """
    cols = []
    for name, places in fields.items():
        for place in places:
            c = place_column(place, name)
            cols.append(present(c).alias(_flag(place, name)))
            cols.append(to_value(c).alias(value_name(place, name)))
    return cols


def place_flags(df: DataFrame, group: str | list[str], fields: dict[str, tuple[str, ...]]) -> DataFrame:
    """Per group (folder): does some row have each (place, name)?"""
    groups = [group] if isinstance(group, str) else group
    return df.groupBy(*groups).agg(*[
        F.max(F.col(_flag(p, n))).alias(_flag(p, n)) for n, ps in fields.items() for p in ps])


def resolve_places(df: DataFrame, flags: DataFrame, group: str | list[str],
                   fields: dict[str, tuple[str, ...]], flags_materialized: bool = False) -> DataFrame:
    """Replace the candidate columns by one column per name, chosen per group.

    ``df`` carries the columns of :func:`place_values` (possibly already
    aggregated); ``flags`` is :func:`place_flags` of the same data. The flags
    table has one row per group, so it is broadcast once its size is checked.
    """
    groups = [group] if isinstance(group, str) else group
    row_flags = [c for c in df.columns if c.startswith("_has__")]
    joined = join_small(df.drop(*row_flags), flags, groups, "inner", materialized=flags_materialized)
    out = []
    for name, places in fields.items():
        chosen = None
        for place in places:
            hit = F.coalesce(F.col(_flag(place, name)), F.lit(False))
            value = F.col(value_name(place, name))
            chosen = F.when(hit, value) if chosen is None else chosen.when(hit, value)
        out.append(chosen.alias(name))
    helper = [c for c in joined.columns if c.startswith("_has__") or c.startswith("_val__")]
    return joined.select(*[F.col(c) for c in joined.columns if c not in helper], *out)
