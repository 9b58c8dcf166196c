"""End-to-end jobs: clean-up, report export and trend, with their outputs on disk.

``run`` is the whole batch: landing logs -> clean table (Parquet by day) ->
top-five report (one CSV file) -> smoothed trend (Parquet). Every output is
rebuilt, not added to, so running it twice on the same input leaves the
same outputs. The clean table is read back from disk for the report, which
cuts the lineage to the raw logs: a lost executor later in the job recomputes
from the clean table, not from the JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrends.plans.ingest import ingest_click_logs
from clicktrends.plans.report import top_publishers_report
from clicktrends.plans.trend import smoothed_trend
from clicktrends.sources.clean_table import read_clean
from clicktrends.sources.report_csv import read_report_csv, write_report_csv


def export_report(spark: SparkSession, clean: DataFrame, csv_dir: str, k: int = 5) -> DataFrame:
    """Write the top-k report as one header-less CSV file (replacing the folder) and read it back."""
    write_report_csv(top_publishers_report(clean, k), csv_dir)
    return read_report_csv(spark, csv_dir)


def write_trend(report: DataFrame, trend_dir: str, unit: int = 1000, sigma: float = 1.0) -> None:
    """Smooth the report's dated series and store them (replacing earlier output)."""
    smoothed_trend(report, unit, sigma).write.mode("overwrite").parquet(trend_dir)


def run(spark: SparkSession, source: str, output: str, k: int = 5, unit: int = 1000,
        sigma: float = 1.0, options: dict[str, str] | None = None) -> DataFrame:
    """Landing logs under ``source`` to ``output``/{clean, report_csv, trend}; returns the trend.

    ``options`` go to the reader of the landing files.
    """
    base = output.rstrip("/")
    clean_dir, csv_dir, trend_dir = f"{base}/clean", f"{base}/report_csv", f"{base}/trend"
    ingest_click_logs(spark, source, clean_dir, mode="overwrite", options=options)
    report = export_report(spark, read_clean(spark, clean_dir), csv_dir, k)
    write_trend(report, trend_dir, unit, sigma)
    return spark.read.parquet(trend_dir)
