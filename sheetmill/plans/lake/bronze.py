"""Load the bronze store and inspect the files in the raw store's write log.

Decoded output is staged to ensure that files reach Python in small batches, regardless of the caller's action.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.functions import addresses
from sheetmill.functions.periods import MONTH_YEAR_SEPARATOR
from sheetmill.operators import editions, grid, objects, reports
from sheetmill.operators.reports import MonthSource
from sheetmill.plans.crawl.discovery import STOP_MARKER, Crawl
from sheetmill.schemas import FILE_KEY, REPORT_PERIOD
from sheetmill.scratch import resolve_output_dir, stage
from sheetmill.session import run_concurrently
from sheetmill.sinks.bronze import BronzeStore
from sheetmill.sinks.table import publish
from sheetmill.sources import workbooks
from sheetmill.sources.inputs import read_input


def store_crawl(crawl: Crawl, store: BronzeStore) -> None:
    """Write a crawl's workbooks, their lineage and the reject log to the bronze store."""
    run_concurrently(
        crawl.spark,
        partial(store.put, crawl.objects()),
        partial(
            store.origins.replace,
            reports.select_reports_to_store(crawl.followed),
            FILE_KEY,
        ),
        partial(crawl.log_rejects, store.folder),
    )


def crawl_to_bronze(
    spark: SparkSession,
    data_dir: str,
    *,
    bronze_dir: str | None = None,
    stop_marker: str | None = STOP_MARKER,
    months: MonthSource = "countdown",
) -> DataFrame:
    """Run bronze ingestion: discover every report in the fetched pages and store its workbook under its period."""
    store = BronzeStore(spark, resolve_output_dir(spark, bronze_dir, "bronze"))
    store_crawl(Crawl(spark, data_dir, stop_marker, months), store)
    return store.read().drop("content")


def misfiled_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_marker: str | None = STOP_MARKER,
    months: MonthSource = "countdown",
) -> DataFrame:
    """Find crawled workbooks that would be stored under a different month from the one in their headings."""
    crawled = objects.repartition_for_decoding(
        stage(Crawl(spark, data_dir, stop_marker, months).objects())
    )
    decoded = workbooks.decode_workbooks(crawled, containing=MONTH_YEAR_SEPARATOR)
    return stage(editions.find_misfiled_workbooks(workbooks.get_sheet_rows(decoded)))


def bronze_sink(
    spark: SparkSession, data_dir: str, *, bronze_dir: str | None = None
) -> DataFrame:
    """Store the latest content for each key in the write log, and return the stored files' metadata."""
    store = BronzeStore(spark, resolve_output_dir(spark, bronze_dir, "bronze"))
    store.put(_read_latest_objects(spark, data_dir))
    return store.read().drop("content")


def bronze_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    bronze_dir: str | None = None,
    stop_marker: str | None = STOP_MARKER,
) -> DataFrame:
    """Upsert a crawl into an existing store and report whether each key was kept, inserted or replaced.

    The store is first initialized from the write log, unless an earlier run created it.
    """
    store = BronzeStore(spark, resolve_output_dir(spark, bronze_dir, "bronze"))
    store.create(_read_latest_objects(spark, data_dir))
    existing_keys = stage(store.read().select(*FILE_KEY))
    crawl = Crawl(spark, data_dir, stop_marker)
    store_crawl(crawl, store)
    crawled_keys = reports.select_reports_to_store(crawl.followed).select(
        *FILE_KEY, F.lit(True).alias("crawled")
    )
    action = (
        F.when(F.isnull("crawled"), "kept")
        .when(F.isnull("existed"), "inserted")
        .otherwise("replaced")
    )
    return (
        store.read()
        .join(existing_keys.withColumn("existed", F.lit(True)), list(FILE_KEY), "left")
        .join(crawled_keys, list(FILE_KEY), "left")
        .select(*FILE_KEY, action.alias("action"), "size", "sha256")
    )


def list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the report files currently in the store, with the period parsed from each key."""
    files = objects.list_files(
        read_input(spark, data_dir, "bronze_objects"),
        size=objects.fingerprint()["size"],
    )
    file_name = addresses.file_name("path").alias("file_name")
    return files.select(
        *FILE_KEY, *REPORT_PERIOD, file_name, "put_id", "stored_at", "size"
    )


def path_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the report period from every key in the write log, regardless of prefix."""
    keys = read_input(spark, data_dir, "bronze_objects").select(*FILE_KEY).distinct()
    return keys.withColumns(addresses.parse_path_period("path"))


def duplicate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files stored under multiple keys, which would be extracted twice or under the wrong period."""
    return objects.find_duplicate_files(read_input(spark, data_dir, "bronze_objects"))


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspect every stored file and report whether it is a readable workbook."""
    inspected = workbooks.inspect_workbooks(
        _files(spark, data_dir).withColumn("sha256", objects.fingerprint()["sha256"])
    )
    return stage(inspected).select(
        *FILE_KEY, "status", F.array_size("sheet_names").alias("sheets"), "sha256"
    )


def sheet_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sheet names of every stored workbook, in workbook order."""
    inspected = workbooks.inspect_workbooks(_files(spark, data_dir))
    return stage(inspected).select(
        *FILE_KEY, F.posexplode("sheet_names").alias("sheet_idx", "sheet_name")
    )


def sheet_scan(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Decode all stored workbooks into typed cells, logging unreadable files and damaged sheets."""
    decoded = stage(workbooks.decode_workbooks(_files(spark, data_dir)))
    publish(
        workbooks.get_decode_failures(decoded),
        f"{resolve_output_dir(spark, out_dir, 'scan')}/decode_rejects",
    )
    cells = grid.explode_non_blank_cells(workbooks.get_sheet_rows(decoded))
    return cells.select(
        *FILE_KEY, "sheet_idx", "row_idx", "col_idx", "sheet_name", "cell.*"
    )


def sheet_at_index(
    spark: SparkSession, data_dir: str, *, sheet_idx: int = 0
) -> DataFrame:
    """Read the sheet at ``sheet_idx`` from every stored workbook as a grid, without decoding the other sheets."""
    decoded = workbooks.decode_workbooks(_files(spark, data_dir), sheet_idx=sheet_idx)
    return stage(
        workbooks.get_sheet_rows(decoded).select(
            *FILE_KEY, "row_idx", "sheet_name", "cells"
        )
    )


def reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored files and sheets that cannot be decoded, with the reason."""
    return stage(
        workbooks.get_decode_failures(
            workbooks.decode_workbooks(_files(spark, data_dir), width=0)
        )
    )


def _read_latest_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    write_log = read_input(spark, data_dir, "bronze_objects")
    return objects.get_write_contents(
        write_log, objects.get_latest_writes(write_log.drop("content"))
    )


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return objects.load_files(read_input(spark, data_dir, "bronze_objects")).drop(
        *REPORT_PERIOD
    )
