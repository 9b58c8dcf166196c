"""Merkle manifests against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from clicktrends.llm import merkle


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes: list[str], at: int) -> tuple[str, list[str]]:
    """The top of the nodes' tree, and the siblings on the way to it."""
    siblings = []
    while len(nodes) > 1:
        run = at // 3 * 3
        siblings += [n for i, n in enumerate(nodes[run:run + 3], run) if i != at]
        nodes, at = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], at // 3
    return nodes[0], siblings


def plain_manifest(rows: list[tuple], changed: dict[int, str]) -> list[tuple]:
    """Per row: leaf, subroot, root, digest of the proof, and the root with ``changed`` leaves (by row) put in."""
    order = sorted(range(len(rows)), key=lambda i: (rows[i][1] is not None, (rows[i][1] or "").encode(),
                                                    rows[i][0] is not None, rows[i][0] or 0, leaf_of(rows[i])))
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: [i for i in order if rows[i][1] == s] for s in sources}

    def root_with(i: int, new: str) -> tuple:
        source = rows[i][1]
        subroots = [climb([new if j == i else leaf_of(rows[j]) for j in members[s]], 0)[0] for s in sources]
        root, upper = climb(subroots, sources.index(source))
        lower = climb([leaf_of(rows[j]) for j in members[source]], members[source].index(i))[1]
        return subroots[sources.index(source)], root, digest(*lower, *upper)

    out = []
    for i, row in enumerate(rows):
        subroot, root, proof = root_with(i, leaf_of(row))
        folded = root_with(i, changed[i])[1] if i in changed else root
        out.append((row[0], leaf_of(row), subroot, root, proof, folded, folded == root))
    return out


def made_up_rows(n: int) -> list[tuple]:
    draw = random.Random(n)
    texts = [None, "", "a\nb", "é\U0001f600\n", "same", "x" * 10_000 + "\n"]
    rows = [(i, draw.choice(["hot", "hot", "b", "Z", "é", None, ""]), draw.choice(["en", None]), draw.choice([None, i]), draw.choice(texts))
            for i in range(n)]
    return rows + [(None, "hot", None, None, "lost")] + rows[:2] if n > 5 else rows


@pytest.mark.parametrize("n, levels", [(1, 7), (2, 7), (4, 1), (60, 1), (60, 7), (200, 2)])
def test_manifest_equals_a_plain_tree(spark, n, levels):
    rows = made_up_rows(n)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, leaf string")
    columns = [F.col(c) for c in merkle.LEAF_COLUMNS]
    offered = [*columns[:-1], F.replace("text", F.lit("\n"), F.lit(""))]
    leaves = docs.select("source", "doc_id", merkle.leaf_digest(columns).alias("leaf"), merkle.leaf_digest(offered).alias("offered"))
    got = merkle.manifest(leaves, levels).withColumn("proof", merkle.proof_digest("proof")).collect()
    changed = {i: leaf_of((*r[:4], r[4].replace("\n", ""))) for i, r in enumerate(rows) if r[4]}
    assert sorted(map(tuple, got), key=str) == sorted(plain_manifest(rows, changed), key=str)


def test_empty_table_has_no_proofs(spark):
    leaves = spark.createDataFrame([], "source string, doc_id long, leaf string, offered string")
    assert merkle.manifest(leaves).count() == 0
