"""Exact search, source mixing and packing against brute force and their guarantees."""

from __future__ import annotations

import math
import os
import shutil
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from clicktrends.llm import exact_search, mixing, packing, ranks
from clicktrends.llm.tokens import WordEncoder, vocabulary_path, word_encoder


def best_by_sorting(rows, queries, k):
    ints = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows}
    out = set()
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(ints[q], v, strict=True)), i) for i, v in ints.items()
                        if i != q and len(v) == len(ints[q]))
        out |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])}
    return out


@pytest.mark.parametrize("shard_rows", [8192, 60])
def test_top_k_matches_sorting_all_scores(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(exact_search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(exact_search, "LEAF_ROWS", 7)
    monkeypatch.setattr(exact_search, "QUERY_BLOCK_ROWS", 9)
    draw = np.random.default_rng(5)
    rows = [(i, [float(x) for x in draw.standard_normal(8)]) for i in range(150)]
    rows += [(1000 + i, rows[3][1]) for i in range(60)] + [(2000, [0.0] * 8), (3000, [1.0, 2.0]), (3001, [2.0, 1.0])]
    odd = [(4000, None), (4001, []), (4002, [None] * 8), (4003, [float("nan")] * 8)]
    queries = [0, 3, 20, 40, 1000, 2000, 3000]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = exact_search.exact_top_k(df, df.where(df.vec_id.isin([*queries, 4000, 4003])), k=10)
    assert {tuple(r) for r in got.collect()} == best_by_sorting(rows, queries, 10)
    assert exact_search.exact_top_k(df.where("vec_id < 0"), df).count() == 0


def test_repeated_rows_take_no_neighbours_place(spark):
    draw = np.random.default_rng(11)
    rows = [(i, [float(x) for x in draw.standard_normal(4)]) for i in range(40)]
    df = spark.createDataFrame(rows * 2, "vec_id long, embedding array<float>")
    got = exact_search.exact_top_k(df, df.where("vec_id in (3, 8)"), k=10).collect()
    assert len(got) == 20 and {tuple(r) for r in got} == best_by_sorting(rows, [3, 8], 10)


def test_rows_with_the_querys_id_hide_no_others():
    tree = exact_search.Tree(np.array([7] * 15 + list(range(20, 30))), np.array([[9.0]] * 15 + [[1.0]] * 10))
    query = np.array([1.0])
    got = tree.search(query, 7, tree.bounds(query[None])[0], 10, -np.inf)
    assert sorted(-i for _, i in got) == list(range(20, 30))


@pytest.mark.parametrize("weights", [[1], [5, 3, 2], [0.5, *[0.01] * 50], [100, 1, 1, 7.5]])
def test_schedule_stays_within_a_block_of_the_weights(weights):
    shares = mixing.period_shares(weights, 1000)
    assert sum(shares) == 1000 and min(shares) >= 1
    slots = mixing.period_schedule(shares)
    assert sorted(s for x in slots for s in x) == list(range(1000))
    for share, own in zip(shares, slots, strict=True):
        done = np.searchsorted(own, np.arange(1001))
        assert np.abs(done - np.arange(1001) * share / 1000).max() < 1


def test_every_document_has_its_place_in_the_mix(spark):
    sizes = {"a": 300, "b": 100, None: 50}
    rows = [(i, s, "x" * 100, 1) for s, n in sizes.items() for i in range(n)]
    rows = [(k, s, t, x) for k, (_, s, t, x) in enumerate(rows)] + [(900, "a", None, 1), (901, "b", "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, slot int")
    got = mixing.mix_slots(docs, {"a": 2.0, "b": 1.0, None: 1.0}, block_chars=100).collect()
    assert len(got) == len(rows)
    chars = defaultdict(int)
    taken = Counter(r["slot"] for r in got if r["doc_id"] < 900)
    assert max(taken.values()) == 1
    for r in sorted((r for r in got if r["on_target"] and r["doc_id"] < 900), key=lambda r: r["slot"]):
        chars[r["source"]] += 1
        for source, weight in (("a", 0.5), ("b", 0.25), (None, 0.25)):
            assert abs(chars[source] - weight * (r["slot"] + 1)) < 1.1
    assert chars[None] == 50
    ordered = mixing.in_mix_order(docs)
    assert ordered.columns == docs.columns and ordered.count() == len(rows)
    assert mixing.mix_slots(docs.limit(0)).count() == 0


def test_sources_without_a_weight_share_one(spark):
    rows = [(i, f"s{i % 7}", "y" * 50) for i in range(70)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert mixing.mix_slots(docs, {"s0": 1.0, "gone": 3.0}, block_chars=50).select("doc_id").distinct().count() == 70


def test_word_by_word_ids_equal_the_librarys():
    path = vocabulary_path()
    encoder, library = WordEncoder(path), Tokenizer.from_file(path)
    # Made-up texts with signs, marks and special strings that tokenizers treat apart.
    texts = ["", "Hello, WORLD!  it's\t1234 don't", "á État İ ΣΣ \x1c \x85 x y z",
             "before<|endoftext|>after <|startoftext|> x", "<| endoftext |>", "w" * 5000, "中文 \U0001f600 ok\r\n"]
    for text in [*texts, *reversed(texts), " ".join(texts[1:3])]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_plan_places_every_rank_once_without_gaps():
    draw = np.random.default_rng(6)
    lengths = Counter(np.minimum(64, draw.lognormal(2.5, 1, 5000).astype(int) + 1).tolist())
    slots = packing.plan_sequences(lengths, 64)
    ranks, used = defaultdict(list), defaultdict(list)
    for length, first, last, sequence, at in slots:
        ranks[length] += range(first, last + 1)
        for i in range(last - first + 1):
            used[sequence + i].append((at, length))
    assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in lengths.items()}
    for pieces in used.values():
        end = 0
        for at, length in sorted(pieces):
            assert at == end
            end += length
        assert end <= 64
    assert sum(n * c for n, c in lengths.items()) / 64 > 0.99 * len(used)


def test_packed_documents_hold_every_token_once(spark, monkeypatch):
    monkeypatch.setattr(ranks, "LEAST_BUCKETS", 4)  # several rows in each
    texts = ["one two three", None, "", "word " * 100, *["same text here"] * 20, *(f"a {'b ' * i}" for i in range(30))]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    got = packing.pack_documents(docs, capacity=32).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sequences = defaultdict(list)
    by_doc = defaultdict(list)
    for r in got:
        by_doc[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for r in sorted(by_doc[i], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            assert r["ids"] == ids[at:at + r["length"]].tobytes()
            at += r["length"]
        assert at == len(ids)
    for pieces in sequences.values():
        starts = np.cumsum([0, *(n for _, n in sorted(pieces))])
        assert [at for at, _ in sorted(pieces)] == starts[:-1].tolist() and starts[-1] <= 32
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_checksums_of_packed_documents(spark, tmp_path):
    texts = ["one two three", None, "word " * 5000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    encoder = WordEncoder(vocabulary_path())
    got = packing.packed_documents(spark, str(tmp_path)).collect()
    assert len(got) == 4
    for r in got:
        ids = encoder.encode(texts[r["doc_id"]]) + np.array([2], "<u4").tobytes()
        assert r["ids_crc32"] == zlib.crc32(ids[4 * r["start"]:4 * (r["start"] + r["length"])])


def test_sequences_follow_the_mix(spark, monkeypatch):
    monkeypatch.setattr(packing, "SLOT_STEP", 1)
    monkeypatch.setattr(packing, "STRETCH_SEQUENCES", 1)
    text = "word " * (mixing.BLOCK_CHARS // 5) + "w"  # a little more than a block
    rows = [(i, "large" if i < 20 else "small", text) for i in range(26)] + [(None, "small", "lost"), (40, "small", None)]
    mixed = corpus_pipeline.source_mix(spark, spark.createDataFrame(rows, "doc_id long, source string, text string"), "")
    slots = {r["doc_id"]: r["slot"] for r in mixed.collect()}
    got = corpus_pipeline.packing(spark, mixed, "").collect()
    assert {r["doc_id"] for r in got} == set(slots)
    assert sum(r["length"] for r in got) == sum({r["doc_id"]: r["doc_tokens"] for r in got}.values())
    sequences = defaultdict(set)
    for r in got:
        sequences[r["doc_id"]].add(r["sequence_id"])
    whole = sorted(range(26), key=slots.get)
    for first, second in zip(whole, whole[1:], strict=False):
        assert max(sequences[first]) < min(sequences[second])
    assert set.union(*sequences.values()) == set(range(max(map(max, sequences.values())) + 1))
    assert sum(i >= 20 for i in whole[:12]) in (3, 4, 5)  # the small source's weight is 0.3


@pytest.mark.parametrize("slot", [None, "slot"])
def test_workers_get_documents_in_small_batches(spark, monkeypatch, slot):
    def batch_sizes(docs, *_, **__):
        def sizes(batches):
            for batch in batches:
                yield batch.assign(start=0, length=1, ids=b"", doc_tokens=len(batch), slot=0)

        return docs.select("doc_id").mapInPandas(sizes, packing.PIECE_SCHEMA + ", slot long")

    monkeypatch.setattr(packing, "token_pieces", batch_sizes)
    docs = spark.range(0, 3000, 1, 1).withColumnRenamed("id", "doc_id")
    sizes = [r["doc_tokens"] for r in packing.pack_documents(docs, "none", slot=slot).collect()]
    assert len(sizes) == 3000 and max(sizes) <= 500


def test_workers_keep_no_words_after_packing(spark, tmp_path):
    vocabulary = shutil.copy(vocabulary_path(), f"{tmp_path}/own.json")  # no other test's words
    docs = spark.createDataFrame([(i, f"word{i} again") for i in range(64)], "doc_id long, text string").repartition(16)
    assert packing.pack_documents(docs, vocabulary).count() == 64

    def remembered(batches):
        for batch in batches:
            yield batch.assign(id=len(word_encoder(vocabulary)._known))

    assert {r["id"] for r in spark.range(0, 64, 1, 64).mapInPandas(remembered, "id long").collect()} == {0}
