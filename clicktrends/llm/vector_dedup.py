"""Near-duplicate vectors by cosine, found through random-hyperplane buckets.

The signs of a vector's projections on random directions form its bucket key;
close vectors often share a key. Several independent tables of keys bring the
chance to miss a pair at the threshold down to a stated rate, and every pair
that meets is checked by its exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from clicktrends.llm.components import connected_components
from clicktrends.operators.joins import join_small, materialize
from clicktrends.tables import load

# Vectors a bucket should hold; larger buckets are compared block by block.
BUCKET_ROWS = 512
BLOCK_ROWS = 2048
SEED = 42

CELL_SCHEMA = "vec_id long, n_links long, root long"


def hash_tables(n_vectors: int, min_cosine: float, miss_rate: float) -> tuple[int, int]:
    """Bits of a key, and tables needed to miss a pair at ``min_cosine`` no more often than ``miss_rate``."""
    bits = max(0, round(math.log2(max(1, n_vectors) / BUCKET_ROWS)))
    meet = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, 1 if meet == 1 else math.ceil(math.log(miss_rate) / math.log(1 - meet))


def finite(vector: str) -> Column:
    """True for vectors that are neither NULL nor empty and whose components are all finite."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & (F.size(vector) > 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.9, miss_rate: float = 0.001) -> DataFrame:
    """One row a vector: ``vec_id, n_links, component_id, kept``.

    Vectors link when their cosine in double precision is at least
    ``min_cosine`` (above 0). ``n_links`` counts the others linked directly,
    ``component_id`` is the smallest vec_id reachable, ``kept`` marks it.
    Vectors that are NULL, zero or hold NULL or non-finite components link with
    nothing, nor do vectors of different lengths. Rows that repeat a vec_id
    count as separate vectors.

    Equal vectors are merged first and counted by their number. Inside a
    bucket links are counted, not listed; only a spanning set of them (each
    vector to the smallest it is joined with there) goes on to the components.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    distinct = materialize(rows.where(finite("embedding") & F.exists("embedding", lambda x: x != 0)).groupBy("embedding")
                           .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
                           .withColumn("size", F.size("embedding")))
    bits, tables = hash_tables(distinct.count(), min_cosine, miss_rate)
    added = StructType().add("keys", ArrayType(LongType()))
    keyed = distinct.mapInPandas(_keys(bits, tables), StructType([*distinct.schema, *added]))
    dealt = _blocks(materialize(keyed))
    met = materialize(dealt.groupBy("size", "table", "key", "cell").applyInPandas(_link(min_cosine), CELL_SCHEMA))

    links = met.groupBy(F.col("vec_id").alias("id")).agg(F.sum("n_links").alias("n_links"))
    component = connected_components(met.select("vec_id", "root"))
    classes = (distinct.join(links, "id", "left").join(component, F.col("id") == F.col("node"), "left")
               .select("embedding", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    return rows.join(classes, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def _unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.stack(vectors.to_numpy()).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _keys(bits: int, tables: int):
    weights = 1 << np.arange(bits, dtype=np.int64)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, same in batch.groupby("size"):
                planes = np.random.default_rng(SEED).standard_normal((size, tables * bits))
                signs = (_unit(same["embedding"]) @ planes > 0).reshape(len(same), tables, bits)
                yield same.assign(keys=list(signs @ weights))

    return add


def _blocks(keyed: DataFrame) -> DataFrame:
    """A row for each vector, table and cell; a cell is a pair of blocks of one bucket."""
    spread = keyed.select("*", F.posexplode("keys").alias("table", "key"))
    large = (spread.groupBy("size", "table", "key").count().where(F.col("count") > BLOCK_ROWS)
             .withColumn("split", F.ceil(F.col("count") / BLOCK_ROWS).cast("int")).drop("count"))
    dealt = (join_small(spread, large, ["size", "table", "key"], "left")
             .withColumn("blocks", F.coalesce("split", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")))
    cell = F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("size", "table", "key", "id", "copies", "embedding", "keys", "block", "blocks", cell.alias("cell")))


def _link(min_cosine: float):
    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        table, cell, blocks = key[1], key[3], rows["blocks"].iloc[0]
        rows = rows.sort_values("id")
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        unit = _unit(rows["embedding"])
        near = unit @ unit.T >= min_cosine
        np.fill_diagonal(near, False)
        if cell // blocks != cell % blocks:  # pairs within a block belong to that block's own cell
            block = rows["block"].to_numpy()
            near &= block[:, None] != block
        left, right = np.nonzero(near)
        if table and len(left):  # pairs that met in an earlier table are counted there
            keys = np.stack(rows["keys"].to_numpy())[:, :table]
            for at in range(0, len(left), 1 << 18):
                some = slice(at, at + (1 << 18))
                met = (keys[left[some]] == keys[right[some]]).any(axis=1)
                near[left[some][met], right[some][met]] = False
            left, right = np.nonzero(near)
        root = np.arange(len(ids))
        while len(left):
            least = root.copy()
            np.minimum.at(least, left, root[right])
            least = least[least]
            if (least == root).all():
                break
            root = least
        linked = near.any(axis=1)
        return pd.DataFrame({"vec_id": ids, "n_links": near @ copies, "root": ids[root]})[linked]

    return count


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9 or more."""
    return near_duplicate_vectors(load(spark, folder, "embeddings"))
