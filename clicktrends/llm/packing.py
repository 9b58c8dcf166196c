"""Packing token sequences of fixed length with little padding.

Texts are cut into pieces of at most one sequence. Only the histogram of piece
lengths, which the sequence length bounds, is planned on the driver; the plan
is joined back to the pieces by their rank among pieces of the same length.

Documents that come with a place in a mix are packed in stretches of that mix,
each planned on its own, so that the sequences follow the mix.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrends.llm.ranks import running_total
from clicktrends.llm.tokens import vocabulary_path, word_encoder
from clicktrends.operators.joins import join_small, materialize
from clicktrends.session import new_run_dir, settings
from clicktrends.tables import load

CAPACITY = 4096
END_OF_TEXT = 2
# A stretch of a mix starts at a multiple of this many slots, and fills about this many sequences or more.
SLOT_STEP = 16
STRETCH_SEQUENCES = 512
# Documents are encoded a few hundred at a time: their texts and ids lie in a task's and its worker's memory several times over.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"
PLAN_SCHEMA = "_stretch long, _length long, _first long, _last long, _sequence long, offset long"


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_OF_TEXT,
                 slot: str | None = None, keep_words: bool = True) -> DataFrame:
    """Every text's token ids with ``end_id`` after them, cut into pieces of at most ``capacity`` ids.

    ``ids`` are little-endian unsigned 32-bit numbers. A NULL or empty text is
    one piece holding only ``end_id``; repeated rows are encoded each. Pieces
    take over the column ``slot``, if one is named. Workers remember words from
    one task to the next, up to 200 MB each; without ``keep_words`` they give
    them up after every task, for jobs whose other steps need that memory.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text, *place in batch.itertuples(index=False, name=None):
                ids = encoder.encode(text) + end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at:at + 4 * capacity]
                    rows.append((doc_id, at // 4, len(piece) // 4, piece, len(ids) // 4, *place))
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", *places])
            yield out.astype(dict.fromkeys(["doc_id", *places], "Int64"))
        if not keep_words:
            encoder.forget()
            pa.default_memory_pool().release_unused()

    places = ["slot"] if slot else []
    return (docs.select(F.col("doc_id").cast("long"), "text", *(F.col(slot).cast("long").alias(p) for p in places))
            .mapInPandas(cut, PIECE_SCHEMA + ", slot long" * len(places)))


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place pieces of each length, longest first, into the emptiest sequences that are open.

    Equal sequences are kept as one pattern with a count, so the work depends
    on the number of lengths, not of pieces. Returns
    ``(length, first_rank, last_rank, first_sequence, offset)``: the pieces of
    that length with ranks from first to last lie at ``offset`` of as many
    sequences in a row.
    """
    placed: list[list[tuple[int, int, int, int]]] = []  # pattern: (length, first rank, skipped, offset)
    counts: list[int] = []
    open_patterns: list[tuple[int, int]] = []  # (-space left, pattern)

    def put(pattern: int, space: int, length: int, rank: int) -> None:
        placed[pattern].append((length, rank, capacity - space))
        if space > length:
            heapq.heappush(open_patterns, (length - space, pattern))

    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left and open_patterns and -open_patterns[0][0] >= length:
            space, pattern = -open_patterns[0][0], open_patterns[0][1]
            heapq.heappop(open_patterns)
            if counts[pattern] > left:  # only some of these sequences get a piece
                rest = counts[pattern] - left
                placed.append([(n, first + left, at) for n, first, at in placed[pattern]])
                counts.append(rest)
                heapq.heappush(open_patterns, (-space, len(placed) - 1))
                counts[pattern] = left
            put(pattern, space, length, rank)
            rank += counts[pattern]
            left -= counts[pattern]
        if left:
            fit = capacity // length
            for share, copies in ((fit, left // fit), (left % fit, 1)):
                if not share or not copies:
                    continue
                placed.append([])
                counts.append(copies)
                for k in range(share):
                    placed[-1].append((length, rank, k * length))
                    rank += copies
                if capacity > share * length:
                    heapq.heappush(open_patterns, (share * length - capacity, len(placed) - 1))
    slots, sequence = [], 0
    for pattern, count in zip(placed, counts, strict=True):
        slots += [(length, first, first + count - 1, sequence, at) for length, first, at in pattern]
        sequence += count
    return slots


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and ``length`` (1 to capacity).

    ``pieces`` is read four times: pass a stored table. Sequences are filled
    without gaps from offset 0. An empty table stays empty.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = plan_sequences(histogram, capacity)
    ranked = running_total(pieces.withColumn("_one", F.lit(1)), "length", ["doc_id", "start"], "_one")
    plan = pieces.sparkSession.createDataFrame(
        slots, "_length long, _first long, _last long, _sequence long, offset long")
    # At most a few entries for each of the capacity's lengths, whatever the number of pieces.
    return (ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length"))
                        & F.col("before").between(F.col("_first"), F.col("_last")))
            .select(*pieces.columns, (F.col("_sequence") + F.col("before") - F.col("_first")).alias("sequence_id"),
                    "offset"))


def _plan_stretch(capacity: int):
    def plan(key: tuple, lengths: pd.DataFrame) -> pd.DataFrame:
        histogram = dict(zip(lengths["length"].tolist(), lengths["count"].tolist(), strict=True))
        rows = [(key[0], *slot) for slot in plan_sequences(histogram, capacity)]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in PLAN_SCHEMA.split(", ")])

    return plan


def pack_in_order(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Like :func:`pack_pieces`, for pieces that also have a ``slot``: sequences are numbered in slot order.

    Pieces share a sequence only with those of the same stretch of slots, so
    every stretch of sequences holds what the slots hold there. Sparse slots
    make longer stretches. Pieces without a slot come last.
    """
    step = F.floor(F.col("slot") / F.lit(SLOT_STEP))
    # One row for each step or stretch of a million tokens or so: small for any corpus.
    earlier = Window.orderBy(F.col("_step").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    steps = (pieces.groupBy(step.alias("_step")).agg(F.sum("length").alias("_tokens"))
             .select("_step", F.floor(F.coalesce(F.sum("_tokens").over(earlier), F.lit(0))
                                      / F.lit(STRETCH_SEQUENCES * capacity)).alias("_stretch")))
    dealt = (pieces.join(F.broadcast(materialize(steps)), step.eqNullSafe(F.col("_step")))
             .withColumn("_kind", F.col("_stretch") * (capacity + 1) + F.col("length")).withColumn("_one", F.lit(1)))
    plan = materialize(dealt.groupBy("_stretch", "length").count().groupBy("_stretch")
                       .applyInPandas(_plan_stretch(capacity), PLAN_SCHEMA))
    before = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    moved = (plan.groupBy("_stretch").agg(F.max(F.col("_sequence") + F.col("_last") - F.col("_first") + 1).alias("_n"))
             .select("_stretch", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_moved")))
    numbered = (plan.join(F.broadcast(moved), "_stretch")
                .select((F.col("_stretch") * (capacity + 1) + F.col("_length")).alias("_planned"), "_first", "_last",
                        (F.col("_sequence") + F.col("_moved")).alias("_sequence"), "offset"))
    ranked = running_total(dealt, "_kind", ["doc_id", "start"], "_one")
    return (join_small(ranked, numbered, (F.col("_kind") == F.col("_planned"))
                       & F.col("before").between(F.col("_first"), F.col("_last")))
            .select(*pieces.columns, (F.col("_sequence") + F.col("before") - F.col("_first")).alias("sequence_id"),
                    "offset"))


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY,
                   slot: str | None = None) -> DataFrame:
    """The packed training sequences, one row for each piece of a document.

    ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``: a sequence
    is the ``ids`` of its rows, joined by ``offset``. With the name of a column
    that holds each document's ``slot`` in a mix, sequences are numbered in the
    order of the mix, and the rows have that ``slot`` too. See
    :func:`token_pieces` for the form of ``ids`` and for odd rows.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "pieces")  # Parquet, so that planning does not read the ids
    pieces = token_pieces(docs, vocabulary or vocabulary_path(), capacity, slot=slot, keep_words=False)
    with settings(spark, SMALL_BATCHES):
        pieces.withColumn("_piece", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    placed = (pack_in_order if slot else pack_pieces)(stored.drop("ids"), capacity)
    return placed.join(stored.select("_piece", "ids"), "_piece").drop("_piece")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where all documents' pieces lie in sequences of at most 4096 tokens, with a checksum of their ids."""
    pieces = token_pieces(load(spark, folder, "documents"), vocabulary_path())
    with settings(spark, SMALL_BATCHES):
        thin = materialize(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
    return pack_pieces(thin)
