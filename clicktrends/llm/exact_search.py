"""Exact top-k search by inner product, with a KD-tree for each shard of the vectors.

Every query searches every shard, but only those parts of its tree whose
bounding box could still hold a better score than the k-th found so far. One
shard is searched first; its k-th scores go along to all others.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrends.llm.vector_dedup import finite
from clicktrends.operators.joins import materialize
from clicktrends.tables import load

SHARD_ROWS = 8192
QUERY_BLOCK_ROWS = 4096
LEAF_ROWS = 128
SCALE = 1024
# Scores stay exact in double precision below this.
EXACT = 2 ** 53

HIT_SCHEMA = "query_id long, vec_id long, score long"


class Tree:
    """KD-tree over integer vectors: median splits on the widest side, tight boxes."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        ids, points = ids[by_id], points[by_id]
        self.low, self.high, self.least, self.leaf, self.children = [], [], [], [], []
        waiting = [(np.arange(len(ids)), -1)]
        while waiting:
            rows, parent = waiting.pop()
            if parent >= 0:
                self.children[parent].append(len(self.leaf))
            box = points[rows]
            self.low.append(box.min(axis=0))
            self.high.append(box.max(axis=0))
            self.least.append(ids[rows].min())
            self.children.append([])
            width = self.high[-1] - self.low[-1]
            if len(rows) <= LEAF_ROWS or not width.any():  # equal points are never split
                rows = np.sort(rows)
                self.leaf.append((ids[rows], points[rows]))
                continue
            half = len(rows) // 2
            cut = np.argpartition(box[:, width.argmax()], half)
            waiting += [(rows[cut[:half]], len(self.leaf)), (rows[cut[half:]], len(self.leaf))]
            self.leaf.append(None)
        self.low, self.high = np.stack(self.low), np.stack(self.high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """No point of a node's box scores higher with a query than this."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, own_id: int, bounds: np.ndarray, k: int, kth: float) -> list[tuple]:
        """The k best ``(score, -id)`` other than the query's own; ``kth``: a score that k others reach."""
        best: list[tuple] = []
        queue = [(-bounds[0], self.least[0], 0)]
        while queue:
            bound, least, node = heapq.heappop(queue)
            if -bound < kth or len(best) == k and (-bound, -least) < best[0]:
                break
            for child in self.children[node]:
                heapq.heappush(queue, (-bounds[child], self.least[child], child))
            if self.children[node]:
                continue
            ids, points = self.leaf[node]
            scores = points @ query
            good = np.flatnonzero((scores >= max(kth, best[0][0] if len(best) == k else -np.inf)) & (ids != own_id))
            for i in good[np.argsort(-scores[good], kind="stable")[:k]]:
                hit = (scores[i], -ids[i])
                heapq.heappush(best, hit) if len(best) < k else heapq.heappushpop(best, hit)
        return best


def _search(k: int):
    def search(key: tuple, rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        hits = []
        if len(rows) and len(queries):
            points, asked = (np.floor(SCALE * np.stack(d["embedding"].to_numpy()).astype(np.float64)) for d in (rows, queries))
            tree = Tree(rows["vec_id"].to_numpy(), points)
            # Rounded bounds may not cut off anything.
            safe = np.abs(points).max() * np.abs(asked).max() * points.shape[1] < EXACT
            bounds = tree.bounds(asked) if safe else np.full((len(asked), len(tree.leaf)), np.inf)
            for i, (own, kth) in enumerate(zip(queries["vec_id"], queries["kth"], strict=True)):
                hits += [(own, -least, int(score)) for score, least in
                         tree.search(asked[i], own, bounds[i], k, -np.inf if pd.isna(kth) else kth)]
        return pd.DataFrame(hits, columns=["query_id", "vec_id", "score"], dtype="int64")

    return search


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's k best vectors: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``. A component x counts as
    floor(1024 x), the score is the inner product of these integers (exact
    below 2^53), ties go to the smaller vec_id, and a query never finds its own
    vec_id. Equal rows count once in either table. Vectors that are NULL or empty or hold NULL or non-finite components take no
    part; vectors of different lengths do not meet. With fewer than k others,
    all are returned; no queries or no vectors give an empty result.
    """
    def part(df: DataFrame) -> DataFrame:
        return materialize(df.select(F.col("vec_id").cast("long"), "embedding", F.size("embedding").alias("size"))
                           .where(finite("embedding") & F.col("vec_id").isNotNull()).distinct())

    rows, asked = part(vectors), part(queries).toDF("vec_id", "embedding", "size")
    shards = 1 + rows.count() // SHARD_ROWS
    blocks = 1 + asked.count() // QUERY_BLOCK_ROWS
    sharded = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    blocked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))

    def searched(first: int, last: int, queries: DataFrame) -> DataFrame:
        every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
        every_shard = F.explode(F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long")))
        return (sharded.where(F.col("shard").between(first, last)).withColumn("block", every_block)
                .groupBy("size", "shard", "block")
                .cogroup(queries.withColumn("shard", every_shard).groupBy("size", "shard", "block"))
                .applyInPandas(_search(k), HIT_SCHEMA))

    hits = searched(0, 0, blocked.withColumn("kth", F.lit(None).cast("double")))
    if shards > 1:
        hits = materialize(hits)
        kth = (hits.groupBy(F.col("query_id").alias("vec_id")).agg(F.min("score").alias("low"), F.count("*").alias("n"))
               .select("vec_id", F.when(F.col("n") >= k, F.col("low")).cast("double").alias("kth")))
        hits = hits.union(searched(1, shards - 1, blocked.join(kth, "vec_id", "left")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = load(spark, folder, "embeddings")
    return exact_top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))
