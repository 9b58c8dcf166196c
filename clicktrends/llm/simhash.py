"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A document's fingerprint is a majority vote, bit by bit, over the hashes of its
word shingles, so texts that share most shingles differ in few bits. Two
fingerprints at most ``2 r`` bits apart have a common value within ``r`` bits of
both: every fingerprint emits all values within ``r`` bits, and those that meet
at a value are linked.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrends.llm.components import connected_components
from clicktrends.operators.joins import materialize
from clicktrends.tables import load

HASH_SEED = 42
# Shingles hashed at a time, so that a very long text needs no more memory.
CHUNK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a text: a bit is 1 if set in over half of the shingle hashes.

    Words are runs without ASCII white space, A-Z lower-cased; a text with
    fewer words than a shingle is one shingle, one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    set_bits = np.zeros(64, np.int64)
    for start in range(0, total, CHUNK):
        part = words[start:start + CHUNK + width - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(width)), strict=False))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        set_bits += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * set_bits > total).tobytes(), "big", signed=True)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row a document: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits (an even number). NULL and empty texts have
    fingerprint zero and are linked like any other; repeated rows stay, each
    with its result; columns other than ``doc_id`` and ``text`` are ignored.

    Equal fingerprints are merged before the variants are made, so a group of
    exact copies costs one row. A value has at most as many fingerprints near
    it as there are variants, which bounds every group; all of them are within
    ``max_bits`` of each other, so linking each to the smallest loses nothing.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    marked = materialize(docs.select("doc_id", fingerprint("text").alias("print")))
    prints = marked.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    component = connected_components(_links(prints.select("print"), max_bits))
    rooted = (prints.join(component, prints["print"] == component["node"], "left")
              .select("print", "first_id", F.coalesce("component", "print").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = rooted.join(smallest, "root").select("print", "component_id")
    return marked.join(by_print, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of distinct fingerprints at most ``max_bits`` apart, enough to join all that are."""
    masks = [sum(1 << bit for bit in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    variants = prints.select("print", F.explode(F.array(*map(F.lit, signed))).alias("mask")).select(
        "print", F.col("print").bitwiseXOR(F.col("mask")).alias("variant"))
    meeting = variants.withColumn("least", F.min("print").over(Window.partitionBy("variant")))
    return (meeting.where(F.col("print") > F.col("least")).select("print", "least").distinct()
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("least"))) <= max_bits))


def keep_first_of_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without their near-duplicates: of each group, the one with the smallest doc_id.

    Rows without a doc_id cannot be told apart and are kept as they are; of
    rows that repeat a doc_id, all stay if that id does.
    """
    known = docs.where(F.col("doc_id").isNotNull())
    copies = (near_duplicates(known, shingle_words, max_bits).where(F.col("doc_id") != F.col("component_id"))
              .select("doc_id").distinct())
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two bits apart."""
    return near_duplicates(load(spark, folder, "documents"))
