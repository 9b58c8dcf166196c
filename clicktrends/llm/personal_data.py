"""Personal data in texts: known shapes, and further mentions that a skip-chain model recognises.

Four patterns find e-mail addresses, IP addresses, payment cards and telephone
numbers. A conditional random field then labels every word that holds a digit
or an at sign. Neighbouring words share potentials, and so do distant words of
a text that are equal or alike (the same last digits, the same name before the
at sign), so that an entity written once in full is recognised where it comes
back in part. Messages are passed along both kinds of link until they settle.

The model learns from the patterns' own finds in a bounded sample of texts.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrends.tables import load

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile("[^0-9]")

# A word with a digit or an at sign, from that sign on.
SIGNAL = re.compile(r"[0-9@]\S*")
SHAPES = str.maketrans({**dict.fromkeys("0123456789", "9"), **dict.fromkeys("abcdefghijklmnopqrstuvwxyz", "a"),
                        **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A")})
OUTER = "\"'`.,;:!?()[]{}<>|*#$%&=/\\-_"
# Numbers count as alike from this many equal last digits on.
ALIKE_DIGITS = 7

# Texts with such words that the model learns from, and the most words taken of each.
SAMPLE_TEXTS, SAMPLE_WORDS = 4000, 200
# Log-odds against personal data without any evidence, and what links are worth before anything is learned.
PRIOR, LINK_PRIOR = 4.0, 12.0
# A word counts as personal data from this probability on.
LEAST_PROBABILITY = 0.9
ROUNDS = 12


def luhn(digits: str) -> bool:
    """Whether the check digit at the end is right."""
    values = [int(d) for d in reversed(digits)]
    return sum(v if i % 2 == 0 else 2 * v - 9 * (v > 4) for i, v in enumerate(values)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of the four known shapes, by kind, then start."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and not NOT_LOCAL.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            found.append((0, start, free))
        else:
            free = at + 1
        at = text.find("@", free)
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append((1, *m.span()))
    for kind, pattern, least, most in ((2, CARD, 13, 19), (3, PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = NOT_DIGIT.sub("", m[0])
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                found.append((kind, *m.span()))
    return found


def signal_words(text: str) -> list[tuple[int, int]]:
    """Start and end of the words that hold a digit or an at sign."""
    out = []
    for m in SIGNAL.finditer(text):
        start, end = m.span()
        while start and not text[start - 1].isspace():
            start -= 1
        out.append((start, end))
    return out


def _features(text: str, start: int, end: int) -> list[str]:
    word = text[start:end].strip(OUTER)
    digits = NOT_DIGIT.sub("", word)
    shape = word[:40].translate(SHAPES)
    before, after = text[max(0, start - 20):start].split()[-1:], text[end:end + 20].split()[:1]
    return [f"shape {shape}", f"form {re.sub(r'(.)\1+', r'\1', shape)}", f"digits {min(len(digits), 20)}",
            f"check {13 <= len(digits) <= 19 and luhn(digits)} {len(digits)}",
            *(f"before {w.lower().strip(OUTER)}" for w in before), *(f"after {w.lower().strip(OUTER)}" for w in after)]


def _keys(word: str) -> list[str]:
    """What makes a word like others: its last digits, or the name in an address."""
    word = word.strip(OUTER).lower()
    digits = NOT_DIGIT.sub("", word)
    name = word.split("@")[0]
    return [digits[-ALIKE_DIGITS:]] * (len(digits) >= ALIKE_DIGITS) + [name] * (len(name) >= 5 and not name.isdigit())


@dataclass
class Words:
    """The words of many texts as one graph: where they are, known labels, features and links."""

    places: list[tuple[int, int, int]]
    labels: np.ndarray
    features: list[list[str]]
    chain: np.ndarray
    skip: np.ndarray


def word_graph(texts: list[str], spans: list[list[tuple]], most_words: int | None = None) -> Words:
    """All signal words of the texts; ``spans`` are the texts' base spans, which give the labels (0: none)."""
    places, labels, features, chain, skip = [], [], [], [], []
    for number, text in enumerate(texts):
        words, first, last_alike = signal_words(text)[:most_words], len(places), {}
        starts, ends = [w[0] for w in words], [w[1] for w in words]
        known = [0] * len(words)
        for kind, start, end in spans[number]:
            for i in range(bisect_right(ends, start), bisect_left(starts, end)):
                known[i] = known[i] or kind + 1
        for i, (start, end) in enumerate(words):
            near = i > 0 and start - ends[i - 1] <= 2
            if near:
                chain.append((first + i - 1, first + i))
            for key in _keys(text[start:end]):
                other = last_alike.get(key)
                if other is not None and other != first + i and not (near and other == first + i - 1):
                    skip.append((other, first + i))
                last_alike[key] = first + i
            places.append((number, start, end))
            features.append(_features(text, start, end))
        labels += known
    return Words(places, np.array(labels, int), features, np.array(chain, int).reshape(-1, 2), np.array(skip, int).reshape(-1, 2))


@dataclass
class Model:
    """Potentials of features, of neighbouring labels and of alike words with the same label."""

    index: dict[str, int]
    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def unary(self, features: list[list[str]]) -> np.ndarray:
        out = np.zeros((len(features), len(KINDS) + 1))
        out[:, 0] = PRIOR
        for i, names in enumerate(features):
            out[i] += self.weights[[self.index[f] for f in names if f in self.index]].sum(axis=0)
        return out

    def marginals(self, words: Words) -> np.ndarray:
        """Probability of every label of every word, by loopy message passing; known labels hold."""
        own = self.unary(words.features)
        known = words.labels > 0
        own[known, words.labels[known]] += 50
        links = np.concatenate([words.chain, words.skip])
        if not len(links):
            return _softmax(own)
        pair = np.concatenate([np.broadcast_to(self.chain, (len(words.chain), *self.chain.shape)),
                               np.broadcast_to(np.diag(self.skip), (len(words.skip), *self.chain.shape))])
        # Every link carries messages both ways.
        source, target = np.concatenate([links[:, 0], links[:, 1]]), np.concatenate([links[:, 1], links[:, 0]])
        pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(links))
        messages = np.zeros((len(source), own.shape[1]))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, messages)
            given = (belief[source] - messages[back])[:, :, None] + pair
            top = given.max(axis=1)
            new = top + np.log(np.exp(given - top[:, None, :]).sum(axis=1))
            messages = 0.3 * messages + 0.7 * (new - new.max(axis=1, keepdims=True))
        belief = own.copy()
        np.add.at(belief, target, messages)
        return _softmax(belief)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(words: Words, steps: int = 300, rate: float = 0.1, decay: float = 0.002) -> Model:
    """Learn the potentials: each word's label given its features and the labels of linked words."""
    names = sorted({f for feats in words.features for f in feats})
    index = {f: i for i, f in enumerate(names)}
    size, n = len(KINDS) + 1, len(words.labels)
    rows = np.repeat(np.arange(n), [len(f) for f in words.features])
    columns = np.array([index[f] for feats in words.features for f in feats], int)
    truth = np.eye(size)[words.labels]
    start = [np.zeros((len(names), size)), np.zeros((size, size)), np.full(size, LINK_PRIOR)]
    params, moments = [p.copy() for p in start], [[np.zeros_like(p), np.zeros_like(p)] for p in start]
    (a, b), (c, d) = words.chain.T, words.skip.T
    for step in range(1, steps + 1 if n else 1):
        logits = np.zeros((n, size))
        logits[:, 0] = PRIOR
        np.add.at(logits, rows, params[0][columns])
        np.add.at(logits, b, params[1][words.labels[a]])
        np.add.at(logits, a, params[1].T[words.labels[b]])
        for one, other in ((c, d), (d, c)):
            np.add.at(logits, one, params[2] * truth[other])
        error = (truth - _softmax(logits)) / n
        gradients = [np.zeros_like(p) for p in params]
        np.add.at(gradients[0], columns, error[rows])
        gradients[1] = truth[a].T @ error[b] + error[a].T @ truth[b]
        gradients[2] = (error[c] * truth[d] + error[d] * truth[c]).sum(axis=0)
        for p, p0, g, (m, v) in zip(params, start, gradients, moments, strict=True):
            g -= decay / max(n, 1) * (p - p0)
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return Model(index, *params)


def train(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS, sample_words: int = SAMPLE_WORDS) -> Model:
    """A model of the first ``sample_texts`` texts with signal words, up to ``sample_words`` words of each.

    Only the words and what stands around them reach the driver.
    """

    def excerpts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                words, parts, at = signal_words(text)[:sample_words], [], 0
                spans = [s[1:] for s in base_spans(text) if words and s[1] < words[-1][1]]
                for start, end in sorted(words + spans):
                    parts += ["\n\n\n"] * (start - 20 > at) + [text[max(at, start - 20):end + 20]]
                    at = max(at, end + 20)
                out.append("".join(parts))
            yield pd.DataFrame({"text": out})

    signal = docs.select("text").where(F.col("text").rlike("[0-9@]"))
    texts = [r["text"] for r in signal.mapInPandas(excerpts, "text string").limit(sample_texts).collect()]
    return fit(word_graph(texts, [base_spans(t) for t in texts]))


SPAN = "struct<kind:string,start:int,end:int,added:boolean>"


def personal_data(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: ``kind, start, end, added``, by kind (email, ip, card, phone), then start.

    Positions are code points, the end exclusive. ``added`` marks the model's
    spans; they never touch one of the patterns'. A NULL text has no spans,
    repeated rows each get theirs, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            spans = [base_spans(t) for t in texts]
            found = [[(*s, False) for s in of_text] for of_text in spans]
            words = word_graph(texts, spans)
            if words.places:
                chances = shared.value.marginals(words)
                best = chances.argmax(axis=1)
                sure = (best > 0) & (chances.max(axis=1) >= LEAST_PROBABILITY) & (words.labels == 0)
                joined = {(a, b) for a, b in words.chain.tolist() if sure[a] and sure[b] and best[a] == best[b]}
                for i in np.flatnonzero(sure).tolist():
                    number, start, end = words.places[i]
                    text = texts[number]
                    start += len(text[start:end]) - len(text[start:end].lstrip(OUTER.replace("(", "")))
                    end = start + len(text[start:end].rstrip(OUTER.replace(")", "")))
                    if (i - 1, i) in joined:
                        start = found[number].pop()[1]
                    if start < end:
                        found[number].append((int(best[i]) - 1, start, end, True))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": [
                [{"kind": KINDS[k], "start": s, "end": e, "added": a} for k, s, e, a in sorted(of_text)] for of_text in found]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(find, f"doc_id string, spans array<{SPAN}>")
            .withColumn("doc_id", F.col("doc_id").cast(kind)))


def personal_data_report(found: DataFrame) -> DataFrame:
    """Counts of the patterns' finds, a digest of their places, and all spans as text, for every row."""
    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: ~s["added"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    docs = load(spark, folder, "documents")
    return personal_data_report(personal_data(docs, train(docs)))
