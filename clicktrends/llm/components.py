"""Connected components of a link table, computed with joins and groupings only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrends.operators.joins import materialize

MAX_ROUNDS = 100


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node; component is the smallest node reachable.

    ``links`` holds two long columns, one undirected link a row, in any order;
    rows with a NULL, repeated links and self links change nothing. An empty
    table gives an empty result.

    Alternates two star contractions: every node's larger neighbours are hung
    on its smallest neighbour, then every node's smaller ones are. The number
    of rounds grows with the logarithm of the longest chain, and no node's
    neighbours are ever gathered in one place: the smallest is an aggregate
    with partial sums, joined back to the links.
    """
    a, b = links.columns
    edges = (links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
             .where(F.col("hi") > F.col("lo")).distinct())
    edges = materialize(edges)
    state = _state(edges)
    for _ in range(MAX_ROUNDS):
        if not state[0]:
            break
        edges = materialize(_hang_smaller(_hang_larger(edges)))
        before, state = state, _state(edges)
        if state == before:
            break
    else:
        raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
    return (edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .union(edges.select("lo", "lo").distinct()))


def _state(edges: DataFrame) -> tuple:
    """Equal before and after a round only when the links stayed the same."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("near")).union(edges.select("lo", "hi"))
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    root = F.least("node", "least")
    return (both.join(least, "node").where((F.col("near") > F.col("node")) & (F.col("near") > root))
            .select(F.col("near").alias("hi"), root.alias("lo")).distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = (edges.join(least, "hi").where(F.col("lo") > F.col("least"))
             .select(F.col("lo").alias("hi"), F.col("least").alias("lo")))
    return moved.union(least.select("hi", F.col("least").alias("lo"))).distinct()
