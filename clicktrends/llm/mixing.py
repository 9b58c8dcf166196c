"""Interleaving sources by target weights, never a block away from the exact mix.

Time is counted in slots of one block of text. A source with weight w should
have had w t blocks by slot t, so its block j may not start before slot j / w
and must be placed by slot (j + 1) / w. Placing the most urgent block that may
start keeps every source less than one block from its share at all times.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrends.llm.ranks import running_total
from clicktrends.operators.joins import materialize
from clicktrends.tables import load

BLOCK_CHARS = 65_536
# The schedule repeats after this many slots; weights are rounded to its parts.
PERIOD = 10_000
# Sources with a weight of their own; the others share one.
MAX_SOURCES = 1_000
# Shares are raised to this power and rescaled, which lifts small sources.
TEMPERATURE = 0.7


def period_shares(weights: list[float], period: int = PERIOD) -> list[int]:
    """Whole blocks a period for each weight: at least one each, in sum the period, rounded to the largest rest."""
    free, total = period - len(weights), sum(weights)
    exact = [w / total * free for w in weights]
    shares = [1 + int(x) for x in exact]
    by_rest = sorted(range(len(weights)), key=lambda i: int(exact[i]) - exact[i])
    for i in by_rest[:period - sum(shares)]:
        shares[i] += 1
    return shares


def period_schedule(shares: list[int]) -> list[list[int]]:
    """The slots of each source's blocks in one period, by earliest deadline among released blocks."""
    period = sum(shares)
    slots: list[list[int]] = [[] for _ in shares]
    waiting = [(0, i) for i in range(len(shares))]
    ready: list[tuple[int, int]] = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            source = heapq.heappop(waiting)[1]
            deadline = -(-(len(slots[source]) + 1) * period // shares[source])
            heapq.heappush(ready, (deadline, source))
        source = heapq.heappop(ready)[1]
        slots[source].append(slot)
        if len(slots[source]) < shares[source]:
            heapq.heappush(waiting, (len(slots[source]) * period // shares[source], source))
    return slots


def mix_slots(docs: DataFrame, weights: dict[str | None, float] | None = None,
              block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The place of every document in the mix: ``doc_id, source, block, slot, on_target``.

    Reading documents by ``slot`` gives the target mix, measured in characters,
    up to the slot where the first source runs out; ``on_target`` marks that
    part. Later slots of that source stay empty, the others go on in order, and
    no document is dropped or repeated. Without ``weights`` each source gets its
    share of all characters to the power 0.7. Sources without a weight of their
    own (beyond the 1,000 largest, or not named) share one. NULL is a source
    like any other, NULL and empty texts take no room, an empty table stays
    empty, and other columns are ignored.
    """
    spark = docs.sparkSession
    thin = materialize(docs.select("doc_id", "source", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars")))
    totals = thin.groupBy("source").agg(F.sum("chars").alias("chars"))
    if weights is None:
        named = {r["source"]: r["chars"] for r in totals.orderBy(F.desc("chars"), "source").limit(MAX_SOURCES).collect()}
    else:
        listed = [s for s in weights if s is not None]
        wanted = F.col("source").isin(listed) | (F.col("source").isNull() if None in weights else F.lit(False))
        named = {r["source"]: r["chars"] for r in totals.where(wanted).collect()}
    rest = (totals.agg(F.sum("chars")).first()[0] or 0) - sum(named.values())
    streams = [(s, False) for s in named] + [(None, True)]
    chars = [*named.values(), rest]
    share = [max(c, 1) ** TEMPERATURE for c in chars]
    if weights is not None:
        scale = sum(weights[s] for s in named) / max(1, sum(named.values()))
        share = [*(weights[s] for s in named), max(rest, 1) * scale or 1]
    if not rest:
        streams, chars, share = (x[:-1] or x for x in (streams, chars, share))
    slots = period_schedule(period_shares(share))

    def slot_of(source: int, block: int) -> int:
        return block // len(slots[source]) * PERIOD + slots[source][block % len(slots[source])]

    runs_out = min(slot_of(i, -(-c // block_chars)) for i, c in enumerate(chars))
    plan = spark.createDataFrame(
        [(i, s, other, slots[i]) for i, (s, other) in enumerate(streams)],
        "stream int, _source string, _other boolean, _slots array<int>")  # PERIOD numbers in all
    own = plan.where(~F.col("_other")).select("stream", "_source")
    other = len(streams) - 1
    streamed = (thin.join(F.broadcast(own), F.col("source").eqNullSafe(F.col("_source")), "left")
                .select("doc_id", "source", "chars", F.coalesce("stream", F.lit(other)).alias("stream")))
    placed = running_total(streamed, "stream", ["doc_id", "chars"], "chars")
    block = F.floor(F.col("before") / F.lit(block_chars))
    turns = F.size("_slots")
    slot = F.floor(block / turns) * PERIOD + F.get("_slots", F.pmod(block, turns).cast("int"))
    return (placed.join(F.broadcast(plan.select("stream", "_slots")), "stream")
            .select("doc_id", "source", block.alias("block"), slot.alias("slot"))
            .withColumn("on_target", F.col("slot") < runs_out))


def in_mix_order(docs: DataFrame, weights: dict[str | None, float] | None = None, slot: str | None = None) -> DataFrame:
    """All documents, sorted so that reading them in order gives the target mix.

    Rows without a doc_id come last; rows that repeat one stay together. With
    ``slot``, a column of that name tells each document's place, NULL without a doc_id.
    """
    place = mix_slots(docs, weights).groupBy("doc_id").agg(F.min("slot").alias("_slot"))
    placed = docs.alias("d").join(place.alias("p"), "doc_id", "left")
    told = [F.col("p._slot").alias(slot)] if slot else []
    return placed.orderBy(F.col("p._slot").asc_nulls_last(), F.col("d.doc_id")).select(
        *(F.col(f"d.`{c}`") for c in docs.columns if c != slot), *told)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies in the mix of all sources."""
    return mix_slots(load(spark, folder, "documents"))
