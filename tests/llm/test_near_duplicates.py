"""Near-duplicate operators and components against brute force on small tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from clicktrends.llm import simhash, vector_dedup
from clicktrends.llm.components import connected_components


def smallest_reachable(nodes, linked) -> dict:
    root = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            for b in nodes:
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def plain_fingerprint(text: str | None, width: int = 3) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        lower = lower.replace(space, " ")
    words = [w for w in lower.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_chains_stars_and_repeats(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    links = [*chain, *star, (5, 5), (None, 3), (9, 8), (8, 9), (8, 9)]
    random.Random(1).shuffle(links)
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(100, 161), 100), 7: 7, **dict.fromkeys(range(200, 260), 7), 8: 8, 9: 8}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_groups_match_brute_force(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(draw.choices(words, k=300)) for _ in range(4)]
    texts = [*base, *(b + " more" for b in base), *(b.replace("w1 ", "W1 ", 1) for b in base),
             None, "", " \t\n", "One", "one", "two words", "a b c", "A b\x1cc d", "x " * 70_000]
    rows = [(100 - i, t, "extra", 1) for i, t in enumerate(texts)] + [(100, texts[0], "again", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id int")
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    root = smallest_reachable(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in got} == {
        (d, f"{p:016x}", root[d]) for d, p in prints.items()}
    kept = simhash.keep_first_of_groups(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(root.values())


def test_simhash_links_every_pair_within_the_distance(spark):
    center = 0x0123456789ABCDEF
    prints = {center} | {center ^ (1 << a) ^ (1 << b) for a in range(0, 64, 7) for b in range(0, 64, 9)} | {0, 3, 15, 1 << 63}
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    links = simhash._links(spark.createDataFrame([(p,) for p in signed], "print long"), 2).collect()
    mask = (1 << 64) - 1
    assert all(((a ^ b) & mask).bit_count() <= 2 for a, b in links)
    joined = {frozenset(x) for x in links}

    def roots(linked):
        return smallest_reachable(sorted(signed), linked)

    assert roots(lambda a, b: frozenset((a, b)) in joined) == roots(lambda a, b: ((a ^ b) & mask).bit_count() <= 2)


def test_simhash_of_an_empty_table_and_odd_distance(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty).count() == 0
    with pytest.raises(ValueError):
        simhash.near_duplicates(empty, max_bits=3)


def check_vectors(spark, rows):
    got = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, n_links string")).collect()
    unit = {}
    for vec_id, vector, _ in rows:
        if vector and all(x is not None and math.isfinite(x) for x in vector) and any(vector):
            v = np.array(vector, np.float32).astype(float)
            unit[vec_id] = v / np.linalg.norm(v)

    def linked(a, b):
        return a != b and a in unit and b in unit and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.9

    ids = [r[0] for r in rows]
    root = smallest_reachable(sorted(ids), linked)
    assert {tuple(r) for r in got} == {(i, sum(linked(i, j) for j in ids), root[i], root[i] == i) for i in ids}


def test_vector_groups_match_brute_force(spark):
    draw = np.random.default_rng(3)
    centers = draw.standard_normal((6, 16))
    near = [(i, [float(x) for x in centers[i % 6] + 0.25 * draw.standard_normal(16)], "x") for i in range(60)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    copies = [(200 + i, near[0][1], "x") for i in range(5)]
    check_vectors(spark, near + copies + [(100 + i, v, "x") for i, v in enumerate(odd)])


def test_vector_groups_over_several_tables_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BUCKET_ROWS", 8)
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 10)
    draw = np.random.default_rng(4)
    one = draw.standard_normal(16)
    close = [(i, [float(x) for x in one + 0.1 * draw.standard_normal(16)], "x") for i in range(40)]
    check_vectors(spark, close + [(100 + i, [float(x) for x in draw.standard_normal(16)], "x") for i in range(30)])


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_dedup.near_duplicate_vectors(empty).count() == 0
    nothing = spark.range(3).select(F.col("id").alias("vec_id"), F.lit(None).cast("array<float>").alias("embedding"))
    assert {tuple(r) for r in vector_dedup.near_duplicate_vectors(nothing).collect()} == {(i, 0, i, True) for i in range(3)}
