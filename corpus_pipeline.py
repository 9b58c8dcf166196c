"""From raw documents to packed training sequences, in stages that each write a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrends.llm.mixing import in_mix_order
from clicktrends.llm.packing import pack_documents
from clicktrends.llm.secrets import without_secrets
from clicktrends.llm.simhash import keep_first_of_groups
from clicktrends.llm.toxicity import without_toxic
from clicktrends.session import new_run_dir
from clicktrends.tables import load


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are predicted toxic."""
    return without_toxic(docs, load(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked."""
    return keep_first_of_groups(docs, shingle_words=3, max_bits=2)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with its secrets masked."""
    return without_secrets(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document a slot in an order that interleaves the sources by target weights."""
    return in_mix_order(docs, slot="slot")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the documents' tokens into training sequences that follow the mix."""
    return pack_documents(docs, slot="slot")


STAGES = [("toxicity", toxicity), ("near_duplicates", near_duplicates), ("secrets", secrets),
          ("source_mix", source_mix), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the table that the one before it wrote."""
    docs = load(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
