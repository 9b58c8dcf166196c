"""The report as a single header-less CSV file.

Every value is quoted, and white space is kept, so ids with commas, quotes or
spaces survive. NULL is written as ``\\N``, which keeps it apart from the empty
id '' and from the text 'null'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "false",
    "nullValue": "\\N",
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

REPORT_SCHEMA = T.StructType([
    T.StructField("publisher_id", T.StringType()),
    T.StructField("click_date", T.DateType()),
    T.StructField("total_clicks", T.LongType()),
])


def write_report_csv(report: DataFrame, path: str, order: list[str] | None = None) -> None:
    """Write one part file, replacing the folder's content, rows in report order.

    The report is small (winners times days), so one task writes it; the sort
    runs inside that single partition.
    """
    order = order or ["publisher_id", "click_date"]
    (report.repartition(1).sortWithinPartitions(*order)
        .write.mode("overwrite").options(**CSV_OPTIONS).csv(path))


def read_report_csv(spark: SparkSession, path: str,
                    schema: T.StructType = REPORT_SCHEMA) -> DataFrame:
    """Read a report CSV back with its column types."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
