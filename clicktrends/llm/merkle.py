"""A Merkle tree over a dataset: one digest for all of it, and a proof for every document.

Every document is a leaf, hashed in Spark. The leaves of each source, by
doc_id, are joined three by three until one digest is left, and the sources'
digests likewise give the root. Trees are cut into blocks of a fixed height:
each task joins whole blocks, so a source of any size takes a few rounds and no
task more than its blocks.

A parent keeps a copy of its hash state before each child. To see what root a
changed document leads to, the state before it is resumed with the new digest
and the siblings to its right; what lies to the left is never hashed again.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrends.operators.joins import join_small, materialize

WIDTH = 3
# Levels that one task joins at once: blocks of 2,187 nodes.
BLOCK_LEVELS = 7
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

NODE = "tree long, pos long, digest string, size long"
PATH = "tree long, pos long, path string"


def leaf_digest(columns: list[Column]) -> Column:
    """SHA-256 of the values, each as its UTF-8 length, a colon and its text; '-' for NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Block:
    """Nodes joined over some levels, with the hash states that their parents keep."""

    def __init__(self, digests: list[str], levels: int | None):
        """Join ``levels`` times, or until one node is left."""
        nodes, self.levels = [d.encode() for d in digests], []
        while len(nodes) > 1 if levels is None else len(self.levels) < levels:
            runs = [nodes[i:i + WIDTH] for i in range(0, len(nodes), WIDTH)]
            parents = [self._states(run) for run in runs]
            self.levels.append((runs, parents))
            nodes = [states[-1].hexdigest().encode() for states in parents]
        self.top = nodes[0].decode()

    @staticmethod
    def _states(run: list[bytes]) -> list:
        states = [hashlib.sha256()]
        for digest in run:
            state = states[-1].copy()
            state.update(digest)
            states.append(state)
        return states

    def path(self, pos: int) -> str:
        """The siblings of a node, level by level: those to the left, a dot, those to the right, a semicolon."""
        out = []
        for runs, _ in self.levels:
            pos, slot = divmod(pos, WIDTH)
            out.append(b"%b.%b;" % (b"".join(runs[pos][:slot]), b"".join(runs[pos][slot + 1:])))
        return b"".join(out).decode()

    def fold(self, pos: int, digest: str) -> str:
        """The top digest if the node at ``pos`` had this digest."""
        new = digest.encode()
        for runs, parents in self.levels:
            pos, slot = divmod(pos, WIDTH)
            state = parents[pos][slot].copy()
            state.update(new + b"".join(runs[pos][slot + 1:]))
            new = state.hexdigest().encode()
        return new.decode()


class Climb:
    """The way from a node to the top of its tree, given by its path."""

    def __init__(self, path: str):
        self.steps = []
        for level in path.split(";")[:-1]:
            left, right = level.encode().split(b".")
            self.steps.append((hashlib.sha256(left), right))

    def fold(self, digest: str) -> str:
        new = digest.encode()
        for before, right in self.steps:
            state = before.copy()
            state.update(new + right)
            new = state.hexdigest().encode()
        return new.decode()


def numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Number the rows from 0 in this order (NULL first), without bringing them into one task."""
    ordered = materialize(df.orderBy(*order)).withColumn("_part", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id())
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition of the sorted table.
    offsets = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")).select(
        "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (ordered.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_row") + F.col("_shift"))
            .select(*df.columns, name))


def _grow(nodes: DataFrame, block_levels: int) -> list[DataFrame]:
    """The trees' nodes, then their blocks' tops, and so on up to one node a tree."""
    width = WIDTH ** block_levels

    def top(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("pos")
        tree, pos, size = (int(group[c].iloc[0]) for c in ("tree", "pos", "size"))
        block = Block(list(group["digest"]), block_levels if size > width else None)
        return pd.DataFrame([(tree, pos // width, block.top, -(-size // width))], columns=["tree", "pos", "digest", "size"])

    rounds, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1 or len(rounds) == 1:
        blocks = rounds[-1].groupBy("tree", F.floor(F.col("pos") / width).alias("block"))
        rounds.append(materialize(blocks.applyInPandas(top, NODE)))
        largest = -(-largest // width)
    return rounds


def _descend(rounds: list[DataFrame], paths: DataFrame, block_levels: int) -> DataFrame:
    """Paths of the nodes of the first of these rounds, from the paths of the nodes above the last."""
    width = WIDTH ** block_levels

    def lower(group: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("pos")
        block = Block(list(group["digest"]), block_levels if group["size"].iloc[0] > width else None)
        rest = above["path"].iloc[0]
        return pd.DataFrame({"tree": group["tree"], "pos": group["pos"],
                             "path": [block.path(i) + rest for i in range(len(group))]})

    for nodes in reversed(rounds):
        paths = materialize(nodes.groupBy("tree", F.floor(F.col("pos") / width).alias("block"))
                            .cogroup(paths.groupBy("tree", "pos")).applyInPandas(lower, PATH))
    return paths


def manifest(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Proofs for a table of leaves: ``doc_id, leaf, subroot, root, proof, folded_root, verified``.

    ``leaves`` has ``source``, ``doc_id``, ``leaf`` (see :func:`leaf_digest`)
    and ``offered``, the digest of the copy to be checked. ``subroot`` is the
    digest of the document's source and ``root`` that of all. ``proof`` lists
    the siblings on the way up, level by level: those to the left, a dot, those
    to the right, a semicolon; a slash parts the source's levels from those
    above. ``folded_root`` is the root that ``offered`` leads to, and
    ``verified`` whether it is the root.

    Rows without a source form one of their own, and a NULL doc_id comes first.
    Repeated rows are leaves of their own, with equal doc_ids ordered by
    digest. An empty table has no rows and no root.
    """
    width = WIDTH ** block_levels
    listed = numbered(materialize(leaves.select("source", "doc_id", "leaf", "offered")), ["source", "doc_id", "leaf", "offered"], "at")
    sources = materialize(numbered(listed.groupBy("source").agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("size")),
                                   ["source"], "tree").withColumnRenamed("source", "of"))
    placed = join_small(listed, sources, F.col("source").eqNullSafe(F.col("of")), materialized=True).select(
        "tree", (F.col("at") - F.col("start")).alias("pos"), "size", "doc_id", "leaf", "offered")

    rounds = _grow(placed.select("tree", "pos", F.col("leaf").alias("digest"), "size"), block_levels)
    subroots = rounds[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("pos"), "digest",
                                 F.lit(sources.count()).alias("size"))
    above = _grow(subroots, block_levels)
    top_paths = _descend(above[:-1], above[-1].select("tree", "pos", F.lit("").alias("path")), block_levels)
    paths = _descend(rounds[1:-1], top_paths.select(F.col("pos").alias("tree"), F.lit(0).cast("long").alias("pos"),
                                              F.concat(F.lit("/"), "path").alias("path")), block_levels)

    def prove(group: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("pos")
        block = Block(list(group["leaf"]), block_levels if group["size"].iloc[0] > width else None)
        rest = above["path"].iloc[0]
        source_part, _, top_part = rest.partition("/")
        to_subroot, to_root = Climb(source_part), Climb(top_part)
        subroot = to_subroot.fold(block.top)
        root = to_root.fold(subroot)
        folded = [to_root.fold(to_subroot.fold(block.fold(i, digest))) for i, digest in enumerate(group["offered"])]
        return pd.DataFrame({
            "doc_id": group["doc_id"], "leaf": group["leaf"], "subroot": subroot, "root": root,
            "proof": [block.path(i) + rest for i in range(len(group))], "folded_root": folded, "verified": [f == root for f in folded]})

    kind = leaves.schema["doc_id"].dataType.simpleString()
    return (placed.withColumn("doc_id", F.col("doc_id").cast("string"))
            .groupBy("tree", F.floor(F.col("pos") / width).alias("block")).cogroup(paths.groupBy("tree", "pos"))
            .applyInPandas(prove, "doc_id string, leaf string, subroot string, root string, proof string, "
                                  "folded_root string, verified boolean")
            .withColumn("doc_id", F.col("doc_id").cast(kind)))


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 of the siblings that a proof lists."""
    return F.sha2(F.translate(proof, ".;/", ""), 256)
