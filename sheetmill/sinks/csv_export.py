"""Spreadsheet-compatible CSV exports that round-trip without data loss."""

from pyspark.sql import DataFrame

from sheetmill.session import default_settings
from sheetmill.sinks.table import WRITE_SETTINGS

# Escape quotes by doubling them, as spreadsheets expect, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as CSV partitioned by ``partition_col``, and return the data read back."""
    spark = df.sparkSession
    with default_settings(spark, WRITE_SETTINGS):
        df.hint("rebalance", partition_col).write.options(**_CSV_OPTIONS).partitionBy(
            partition_col
        ).csv(path, mode="overwrite")
    reader = spark.read.schema(df.schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path).select(df.columns)
