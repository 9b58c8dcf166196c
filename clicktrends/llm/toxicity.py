"""Toxicity scores from boosted trees over a few dense features of a text.

The labelled documents teach a lexicon of word stems that mark toxic texts, the
trees, and the calibration that turns their output into a probability. Each
step learns from what the one before says of documents it has not seen: the
documents are dealt into folds, and each fold is judged by a lexicon and by
trees learned from other folds. Scoring reads every text once.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktrends.operators.joins import materialize
from clicktrends.tables import load

# Labelled documents used for learning, drawn by a hash of their doc_id.
MAX_LABELLED = 20_000
# A stem enters the lexicon if it is in this many toxic texts and in this share of them, and its
# words are this many times likelier there.
MIN_TOXIC_TEXTS = 3
MIN_TOXIC_SHARE = 0.01
MIN_RATIO = 8
MAX_STEMS = 2_000
# Parts of the labelled documents, an even number.
FOLDS = 4
# Letters of a stem; a word counts by its longest stem in the lexicon.
STEM_LETTERS = (7, 6, 5, 4)
# Words within this many places of "you" count as aimed at the reader.
NEARBY = 6

SECOND_PERSON = frozenset((
    "you", "your", "yours", "yourself", "u", "ur",
    "du", "dich", "dir", "dein", "deine", "ihr", "euch",
    "tu", "te", "toi", "ton", "ta", "vous", "votre",
    "tú", "ti", "usted", "ustedes", "vosotros"))
# Digits and signs written in place of letters.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")

WORD = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"[a-z]+[0-9@$!*][a-z0-9@$!*]*[a-z]")
CAPITAL = re.compile(r"[A-Z]")
SHOUTED = re.compile(r"[!?]{2,}")

FEATURES = ["hit_rate", "weight_rate", "log_hits", "log_weight", "distinct_hits", "aimed_rate", "you_rate", "capital_rate", "mark_rate",
            "shout_rate", "disguise_rate", "disguised_hits", "log_words"]


class Lexicon:
    """Word stems and how strongly each speaks for a toxic text."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self._starts = {stem[:min(STEM_LETTERS)] for stem in weights}

    def hits(self, words: list[str]) -> list[tuple[int, float]]:
        """Place and weight of each word with a stem in the lexicon."""
        n = min(STEM_LETTERS)
        near = [i for i, w in enumerate(words) if w[:n] in self._starts]
        found = ((i, next((self.weights[words[i][:k]] for k in STEM_LETTERS if words[i][:k] in self.weights), 0.0))
                 for i in near)
        return [(i, weight) for i, weight in found if weight]


def text_features(text: str | None, lexicon: Lexicon) -> list[float]:
    """The text's values for ``FEATURES``; zeros for NULL, empty and wordless texts."""
    text = text or ""
    lower = text.lower()
    words = WORD.findall(lower)
    n, size = len(words) or 1, len(text) or 1
    weighted = lexicon.hits(words)
    hits, weight = [i for i, _ in weighted], sum(w for _, w in weighted)
    you = [i for i, w in enumerate(words) if w in SECOND_PERSON]
    near = np.searchsorted(you, [i + NEARBY + 1 for i in hits]) - np.searchsorted(you, [i - NEARBY for i in hits])
    disguised = DISGUISED.findall(lower)
    found = len(lexicon.hits([w.translate(LOOKALIKES) for w in disguised]))
    return [len(hits) / n, weight / n, math.log1p(len(hits)), math.log1p(weight), len({words[i][:5] for i in hits}), np.count_nonzero(near) / n,
            len(you) / n, len(CAPITAL.findall(text)) / size, (text.count("!") + text.count("?")) / size,
            len(SHOUTED.findall(text)) / n, len(disguised) / n, found, math.log1p(len(words))]


def learn_lexicons(labelled: DataFrame) -> list[Lexicon]:
    """For each fold, the stems used mostly in toxic texts of the other folds; last, those of all folds.

    ``labelled`` has ``text``, ``toxic`` and ``fold``. A lexicon holds at most 2,000 stems.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: Counter = Counter()
            for text, toxic, fold in zip(batch["text"], batch["toxic"], batch["fold"], strict=True):
                own = Counter(w[:k] for w in WORD.findall((text or "").lower()) for k in STEM_LETTERS if k <= len(w) or k == 4)
                for stem, n in own.items():
                    counts[fold, stem, toxic] += n
                    if toxic:
                        counts[fold, stem, None] += 1
            keys = {(fold, stem) for fold, stem, _ in counts}
            yield pd.DataFrame([(*k, counts[*k, None], counts[*k, 1], counts[*k, 0]) for k in keys],
                               columns=["fold", "stem", "texts", "toxic", "clean"])

    names, lexicons = ("texts", "toxic", "clean"), range(FOLDS + 1)
    sums = [F.sum(F.when(F.col("fold") != left_out, F.col(c)).otherwise(0)).alias(f"{c}_{left_out}")
            for left_out in lexicons for c in names]
    counted = materialize(labelled.select("text", "toxic", "fold").mapInPandas(
        count, "fold int, stem string, texts long, toxic long, clean long").groupBy("stem").agg(*sums))
    words = counted.agg(*(F.sum(c).alias(c) for c in counted.columns[1:])).first()
    toxic_texts = {r["fold"]: r["count"] for r in labelled.where("toxic = 1").groupBy("fold").count().collect()}

    def best(left_out: int) -> DataFrame:
        texts, toxic, clean = (f"{c}_{left_out}" for c in names)
        ratio = (F.col(toxic) + 0.5) / (F.col(clean) + 0.5) * (((words[clean] or 0) + 1) / ((words[toxic] or 0) + 1))
        least = max(MIN_TOXIC_TEXTS, MIN_TOXIC_SHARE * sum(n for fold, n in toxic_texts.items() if fold != left_out))
        return (counted.where((F.length("stem") > 2) & (F.col(texts) >= least) & (ratio >= MIN_RATIO))
                .orderBy(F.desc(texts), "stem").limit(MAX_STEMS)
                .select(F.lit(left_out).alias("left_out"), "stem", F.log(ratio).alias("weight")))

    weights: list[dict[str, float]] = [{} for _ in lexicons]
    for row in reduce(DataFrame.union, map(best, lexicons)).collect():
        weights[row["left_out"]][row["stem"]] = row["weight"]
    return [Lexicon(w) for w in weights]


def with_features(docs: DataFrame, lexicon: Lexicon, *kept: str) -> DataFrame:
    """``kept`` columns of ``docs`` and one double for each of ``FEATURES``."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([text_features(t, lexicon) for t in batch["text"]], float).reshape(-1, len(FEATURES))
            yield pd.concat([batch[list(kept)], pd.DataFrame(values, columns=FEATURES, index=batch.index)], axis=1)

    schema = StructType([docs.schema[c] for c in kept])
    for name in FEATURES:
        schema = schema.add(name, "double")
    return docs.select(*dict.fromkeys([*kept, "text"])).mapInPandas(measure, schema)


class ToxicityModel:
    """Scores texts between 0 and 1; see :func:`train`."""

    def __init__(self, lexicon: Lexicon, trees=None, calibration=None, base_rate: float = 0.0):
        self.lexicon, self.trees, self.calibration, self.base_rate = lexicon, trees, calibration, base_rate

    def score(self, docs: DataFrame, *kept: str) -> DataFrame:
        """``kept`` columns, ``score`` and ``predicted`` (1 from a score of 0.5)."""
        if self.trees is None:
            scored = docs.select(*kept, F.lit(self.base_rate).alias("score"))
        else:
            scored = self.calibration.transform(_margins(self.trees, with_features(docs, self.lexicon, *kept)))
        bounded = F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))
        return scored.select(*kept, bounded.alias("score"), (bounded >= 0.5).cast("int").alias("predicted"))


def _assembled(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)


def _margins(trees, features: DataFrame) -> DataFrame:
    return trees.transform(_assembled(features)).withColumn("margin", vector_to_array("rawPrediction")[1])


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from documents whose ``labels.toxic`` is 0 or 1.

    At most about ``max_labelled`` labelled documents are used, chosen by a hash
    of doc_id. Where the labels do not hold both classes, every text scores the
    share of toxic labels (0 without any).
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    part = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_000))
    drawn = known.where(part < int(1_000_000 * min(1.0, max_labelled / max(1, known.count()))))
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
                         .withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int")).repartition(16, "doc_id"))
    half = F.col("fold") % 2
    sizes = sample.groupBy(half, "toxic").count().count()
    if sizes < 4:
        return ToxicityModel(Lexicon({}), base_rate=sample.agg(F.avg("toxic")).first()[0] or 0.0)
    lexicons = learn_lexicons(sample)
    measured = materialize(reduce(DataFrame.union, (
        with_features(sample.where(F.col("fold") == fold), lexicons[fold], "toxic", "fold") for fold in range(FOLDS)))
        .withColumn("toxic", F.col("toxic").cast("double")).coalesce(2))
    judged = [_margins(_fit_trees(measured.where(half != side)), measured.where(half == side)) for side in (0, 1)]
    calibration = IsotonicRegression(featuresCol="margin", labelCol="toxic", predictionCol="score").fit(
        judged[0].union(judged[1]).select("margin", "toxic").coalesce(1))
    return ToxicityModel(lexicons[-1], _fit_trees(measured), calibration)


def _fit_trees(measured: DataFrame):
    return GBTClassifier(labelCol="toxic", maxDepth=3, maxIter=12, stepSize=0.3, seed=42).fit(_assembled(measured))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document, learned from the labels of those not held out."""
    docs = load(spark, folder, "documents")
    model = train(docs, load(spark, folder, "labels").where(~held_out()))
    return model.score(docs.withColumn("held_out", held_out()), "doc_id", "held_out").select(
        "doc_id", "held_out", "score", "predicted")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted toxic, in their own columns, each row judged by its own text."""
    model = train(docs, labels)
    names = [c if c == "text" else f"_{i}" for i, c in enumerate(docs.columns)]  # apart from the features' names
    return model.score(docs.toDF(*names), *names).where("predicted = 0").select(*names).toDF(*docs.columns)
