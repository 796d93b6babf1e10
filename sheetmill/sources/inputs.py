"""Readers for the input tables, each a Parquet file or directory named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from sheetmill.operators.relational import ensure_parallelism
from sheetmill.schemas import INPUT_SCHEMAS


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid opening files for schema inference."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        get_input_path(data_dir, table_name)
    )


def read_pages(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a log of HTML pages for parallel parsing. HTML compresses well, so even small inputs are costly to parse."""
    return ensure_parallelism(read_input(spark, data_dir, table_name))


def read_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sheet rows without ``loaded_at``, which is only needed to compare editions."""
    return read_input(spark, data_dir, "sheet_rows").drop("loaded_at")
