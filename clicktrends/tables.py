"""Loading the project's tables from a folder of Parquet files.

A table folder holds one ``<name>.parquet`` per table: ``landing_lines`` (raw
lines of the landing objects), ``june_lines`` (the same for the month after),
``landing_files`` (the object listing),
``clean_history`` (the clean table in its older layout) and
``watched_publishers`` (analysts' publisher lists).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrends.sources.clean_table import from_history


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "landing_lines")


def june_lines(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "june_lines")


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "landing_files")


def clean_history(spark: SparkSession, folder: str) -> DataFrame:
    """The older clean table, as stored."""
    return load(spark, folder, "clean_history")


def clean_history_table(spark: SparkSession, folder: str) -> DataFrame:
    """The older clean table mapped to the current clean-table columns."""
    return from_history(clean_history(spark, folder))


def watched_publishers(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "watched_publishers")
