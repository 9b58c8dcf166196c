"""Joining a large table with a small one only after the small one's size is known.

``join_small`` materialises the small side to the checkpoint folder (which also
cuts its lineage, so a lost executor does not recompute it from the raw logs),
counts its rows, and broadcasts it only under a row limit. Above the limit it
falls back to an ordinary shuffle join, where adaptive execution still splits
skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrends.session import shared_dir

# Rows of a small side that may be broadcast: lookup tables of a few columns
# (one row per folder, per publisher or per day) stay well under 100 MB.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Compute once and keep in the checkpoint folder (reliable, lineage cut).

    Uses the session's shared checkpoint folder (see
    :func:`clicktrends.session.shared_dir`).
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_small(big: DataFrame, small: DataFrame, on: str | list[str] | Column,
               how: str = "inner", max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
               materialized: bool = False) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only if it is proven small.

    Pass ``materialized=True`` when ``small`` was already checkpointed.
    """
    if not materialized:
        small = materialize(small)
    side = F.broadcast(small) if small.count() <= max_rows else small
    return big.join(side, on, how)


# Up to this many listed values become a literal IN filter.
DEFAULT_MAX_LITERALS = 1000


def keep_listed(df: DataFrame, key: str, listed: DataFrame, max_literals: int = DEFAULT_MAX_LITERALS) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among the values of ``listed`` (one column; NULL matches nothing).

    A short list becomes a literal ``IN`` filter, which Parquet scans push down
    to skip row groups; a list longer than ``max_literals`` becomes a semi join
    (broadcast once its size is checked). At most ``max_literals + 1`` values
    are fetched to decide.
    """
    column = listed.columns[0]
    values = [r[0] for r in listed.where(F.col(column).isNotNull()).distinct()
              .limit(max_literals + 1).collect()]
    if len(values) <= max_literals:
        return df.where(F.col(key).isin(values)) if values else df.where(F.lit(False))
    return join_small(df, listed.select(F.col(column).alias(key)), key, "left_semi")
