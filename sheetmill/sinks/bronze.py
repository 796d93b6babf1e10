"""The bronze store: raw workbook bytes, keyed by archive and path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheetmill.functions.addresses import is_report_file
from sheetmill.operators.objects import fingerprint
from sheetmill.operators.relational import broadcast_if_small
from sheetmill.schemas import FILE_SCHEMA, FILE_KEY, REPORT_PERIOD
from sheetmill.scratch import staging
from sheetmill.sinks.table import Table

OBJECT_SCHEMA = f"{FILE_SCHEMA}, size bigint, sha256 string, content binary"
_ORIGIN_SCHEMA = (
    f"{FILE_SCHEMA}, title string, article_url string, attachment_url string"
)

# Binary content is expensive to rewrite, so each period is bucketed even on a small cluster.
MIN_OBJECT_BUCKETS = 8


def object_table(
    spark: SparkSession, path: str, schema_ddl: str = OBJECT_SCHEMA
) -> Table:
    """Return a table of workbook bytes, partitioned by report period and bucketed by file key."""
    return Table(
        spark,
        path,
        StructType.fromDDL(schema_ddl),
        REPORT_PERIOD,
        FILE_KEY,
        MIN_OBJECT_BUCKETS,
    )


class BronzeStore:
    """Workbooks stored in a Parquet table partitioned by report period, to avoid millions of small files.

    Size and digest are stored alongside the content, so listing the store never reads a workbook.
    ``origins`` records the source report of each crawled object.
    """

    def __init__(self, spark: SparkSession, bronze_dir: str):
        self.folder = bronze_dir
        self.objects = object_table(spark, f"{bronze_dir}/objects")
        origin_schema = StructType.fromDDL(_ORIGIN_SCHEMA)
        self.origins = Table(
            spark, f"{bronze_dir}/origins", origin_schema, ["report_year"], FILE_KEY
        )

    def create(self, objects_df: DataFrame) -> None:
        """Initialize the store from ``objects_df`` (one row per key), unless it is already initialized."""
        self.objects.create(objects_df.withColumns(fingerprint()))

    def put(self, objects_df: DataFrame) -> None:
        """Upsert ``objects_df`` (one row per key), skipping objects whose content is unchanged."""
        objects_df = objects_df.withColumns(fingerprint())
        if not self.objects.exists():
            self.objects.append(objects_df)
            return
        version_key = [*FILE_KEY, "sha256"]
        with staging() as stage:
            incoming_df = stage(objects_df.select(*version_key, *REPORT_PERIOD))
            changed_df = stage(
                incoming_df.join(
                    self.objects.matching(incoming_df, version_key),
                    version_key,
                    "left_anti",
                )
            )
            if not changed_df.isEmpty():
                keys_df = broadcast_if_small(
                    changed_df.select(*FILE_KEY), F.octet_length("path")
                )
                self.objects.replace(
                    objects_df.join(keys_df, list(FILE_KEY), "left_semi"), FILE_KEY
                )

    def read(self) -> DataFrame:
        """Return all stored objects."""
        return self.objects.read()

    def report_files(self) -> DataFrame:
        """Return the files under the reports prefix. Raises ``FileNotFoundError`` if the store is missing."""
        if not self.objects.exists():
            raise FileNotFoundError(f"there is no bronze store in {self.folder}")
        return self.read().filter(is_report_file(F.col("path")))
