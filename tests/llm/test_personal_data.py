"""Personal data against plain patterns and an exact sum over all labellings. All names and numbers are made up."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from clicktrends.llm import personal_data as pii

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text: str | None) -> list[str]:
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and pii.luhn(digits), "phone": 9 <= len(digits) <= 15}
            out += [f"{kind}:{m.start()}:{m.end()}"] if fits[kind] else []
    return out


def made_up_texts() -> list[str | None]:
    draw = random.Random(3)
    odd = [None, "", "é\U0001f600 a@b.cd@e.fg x@@y.z @a.b a.b@c", "1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.255 1.2.3", "+1 2 +12345678 +1 (204) 555-0142.",
           "4111 1111 1111 1111 4111-1111-1111-1112 0000000000000", "+1+22-333 444 555+6", "a@b-.c..d _%@x.y"]
    return odd + ["".join(draw.choices("+@.- 0123456789ab()", k=draw.randint(20, 300))) for _ in range(300)]


def made_up_docs() -> list[str]:
    """Letters with numbers and addresses in full, and ordinary numbers."""
    draw = random.Random(4)

    def letter() -> str:
        name = "".join(draw.choices("abcdeilmnort", k=6))
        parts = [f"write to {name}.{draw.randint(10, 99)}@mail{draw.randint(0, 9)}.example.org soon",
                 f"ring +1 ({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)} today", f"host 10.{draw.randint(0, 255)}.3.{draw.randint(0, 255)} is up",
                 f"in {draw.randint(1700, 2020)} it was {draw.randint(2, 99)}% more", f"version {draw.randint(1, 9)}.0 came", f"order {draw.randint(10**8, 10**9)} left"]
        return ". ".join(draw.sample(parts, 4))

    return [letter() for _ in range(400)]


def test_known_shapes_match_plain_patterns(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] * 2, "doc_id long, text string, spans string")
    got = pii.personal_data_report(pii.personal_data(docs, pii.train(docs))).collect()
    assert len(got) == 2 * len(texts)
    for r in got:
        want = plain_spans(texts[r["doc_id"]])
        assert tuple(r)[1:5] == tuple(sum(s.startswith(k) for s in want) for k in PLAIN)
        assert r["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert set(want) <= set(r["spans"].split(",")) | {""}
    assert pii.personal_data(docs.limit(0), pii.train(docs.limit(0))).count() == 0


def test_partial_mentions_are_found_through_their_links(spark):
    full = "Ring +1 (204) 555-0142 or write to marlon.57@mail3.example.org"
    texts = [f"{full}. Later: is (204)5550142 right? And marlon.57 again.", "Is (204)5559999 right? And wanda_x58 again.",
             "In 1984 it was 12% more, version 3.0 came, order 555014277 left, page 12-19."]
    docs = spark.createDataFrame([(-i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    model = pii.train(spark.createDataFrame([(t,) for t in made_up_docs()], "text string"))
    got = {r["doc_id"]: [(s["kind"], texts[-r["doc_id"]][s["start"]:s["end"]]) for s in r["spans"] if s["added"]]
           for r in pii.personal_data(docs, model).collect()}
    assert got == {0: [("email", "marlon.57"), ("phone", "(204)5550142")], -1: [], -2: []}


@pytest.mark.parametrize("links", [[], [(0, 2)], [(0, 2), (1, 3)]])
def test_messages_give_the_exact_marginals(links):
    draw = np.random.default_rng(5)
    chain = [(0, 1)] if len(links) == 2 else [(0, 1), (2, 3)][:len(links) + 1]
    words = pii.Words([(0, i, i) for i in range(4)], np.array([0, 0, 3, 0]), [[str(i)] for i in range(4)],
                      np.array(chain).reshape(-1, 2), np.array(links, int).reshape(-1, 2))
    model = pii.Model({str(i): i for i in range(4)}, draw.normal(size=(4, 5)), draw.normal(size=(5, 5)), draw.normal(size=5) + 2)
    exact = np.zeros((4, 5))
    for labels in product(range(5), repeat=4):
        if labels[2] != 3:
            continue
        score = sum(model.weights[i, y] + pii.PRIOR * (y == 0) for i, y in enumerate(labels))
        score += sum(model.chain[labels[a], labels[b]] for a, b in chain) + sum(model.skip[labels[a]] * (labels[a] == labels[b]) for a, b in links)
        exact[range(4), labels] += np.exp(score)
    assert np.allclose(model.marginals(words), exact / exact.sum(axis=1, keepdims=True), atol=1e-4)


def test_very_long_texts_take_linear_time():
    assert pii.base_spans("1" * 300_000 + " .1" * 100_000 + "a" * 300_000 + "@") == []
    assert len(pii.signal_words("x" * 300_000 + "1 " * 100_000)) == 100_000
