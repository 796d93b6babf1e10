"""Full and incremental loads of the silver store from workbook files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.layouts.datasets import SILVER_LAYOUTS, TRADE
from sheetmill.operators import extraction, objects, trade
from sheetmill.operators.file_extraction import extract_files
from sheetmill.operators.reports import MonthSource
from sheetmill.plans.crawl.discovery import STOP_MARKER, Crawl
from sheetmill.plans.lake.bronze import store_crawl
from sheetmill.schemas import FILE_KEY, REPORT_PERIOD, WORKBOOK_COLUMNS
from sheetmill.scratch import resolve_output_dir, stage
from sheetmill.sinks.bronze import BronzeStore
from sheetmill.sinks.runs import current_run, resolve_run_number
from sheetmill.sinks.silver import SilverStore
from sheetmill.sinks.table import Table, publish
from sheetmill.sources import file_tree
from sheetmill.sources.inputs import read_input, read_sheets


def extract_all(
    spark: SparkSession, data_dir: str, *, silver_dir: str | None = None
) -> DataFrame:
    """Run the silver job: extract GDP, trade and investment from every stored workbook into their tables."""
    silver = SilverStore(spark, resolve_output_dir(spark, silver_dir, "silver"))
    writes = read_input(spark, data_dir, "bronze_objects")
    file_listing = stage(objects.list_files(writes))
    silver.rebuild(objects.load_files(writes, file_listing), file_listing)
    return silver.facts()


def extract_store(
    spark: SparkSession, data_dir: str, *, silver_dir: str | None = None
) -> DataFrame:
    """Run the silver job on the store that the bronze job wrote to DATA_DIR."""
    silver = SilverStore(spark, resolve_output_dir(spark, silver_dir, "silver"))
    silver.rebuild(
        objects.repartition_for_decoding(BronzeStore(spark, data_dir).report_files())
    )
    return silver.facts()


def extract_rejects(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Log every stored file and expected table that the silver job would reject, without loading silver."""
    files = objects.load_files(read_input(spark, data_dir, "bronze_objects"))
    with extract_files(files, SILVER_LAYOUTS) as result:
        return publish(
            result.rejects.drop(*REPORT_PERIOD),
            f"{resolve_output_dir(spark, out_dir, 'silver')}/extract_rejects",
        )


def extract_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    silver_dir: str | None = None,
    first_run_before: str | None = "2025-07-01",
) -> DataFrame:
    """Extract only new or overwritten files and return the current row counts per file.

    If ``first_run_before`` is set, a new store first loads the writes before that time in a separate run.
    """
    writes = read_input(spark, data_dir, "bronze_objects")
    silver = SilverStore(spark, resolve_output_dir(spark, silver_dir, "silver"))
    if first_run_before and resolve_run_number(spark, silver.folder) == 1:
        with current_run(spark, silver.folder) as run:
            silver.catch_up(
                writes.filter(
                    F.col("stored_at") < F.to_timestamp_ntz(F.lit(first_run_before))
                ),
                run.number,
            )
    with current_run(spark, silver.folder) as run:
        silver.catch_up(writes, run.number)
    return silver.file_summary()


def bronze_trade_current(
    spark: SparkSession, data_dir: str, *, silver_dir: str | None = None
) -> DataFrame:
    """Incrementally load the stored files into the silver store and return the current trade figures."""
    silver = SilverStore(spark, resolve_output_dir(spark, silver_dir, "silver"))
    with current_run(spark, silver.folder) as run:
        silver.catch_up(read_input(spark, data_dir, "bronze_objects"), run.number)
    return trade.get_current_figures(silver.with_editions(TRADE))


def trade_from_files(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export the stored workbooks as files in a directory tree, then extract trade data from it."""
    out_dir = resolve_output_dir(spark, out_dir, "files")
    writes = read_input(spark, data_dir, "bronze_objects")
    file_listing = stage(objects.list_files(writes))
    file_tree.write_files(
        objects.load_files(writes, file_listing), file_listing, f"{out_dir}/workbooks"
    )
    return trade_from_tree(
        spark, f"{out_dir}/workbooks", silver_dir=f"{out_dir}/silver"
    )


def trade_from_tree(
    spark: SparkSession, data_dir: str, *, silver_dir: str | None = None
) -> DataFrame:
    """Extract trade data from the workbook files at DATA_DIR/{archive_id}/{key}."""
    silver = SilverStore(
        spark, resolve_output_dir(spark, silver_dir, "silver"), [TRADE]
    )
    silver.rebuild(file_tree.read_tree(spark, data_dir))
    return silver.tables[TRADE].read()


def pages_to_silver(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    stop_marker: str | None = STOP_MARKER,
    months: MonthSource = "countdown",
) -> DataFrame:
    """Run the bronze and silver jobs in order, and join each figure to its source article.

    A run interrupted after the bronze stage resumes at the silver stage.
    """
    lake_dir = resolve_output_dir(spark, lake_dir, "lake")
    bronze = BronzeStore(spark, f"{lake_dir}/bronze")
    with current_run(spark, lake_dir) as run:
        if not run.has_done("bronze"):
            store_crawl(Crawl(spark, data_dir, stop_marker, months), bronze)
            run.mark_done("bronze")
        facts = extract_store(spark, bronze.folder, silver_dir=f"{lake_dir}/silver")
    return facts.join(
        bronze.origins.read().drop("attachment_url"),
        [*FILE_KEY, *REPORT_PERIOD],
        "left",
    )


def silver_sink(
    spark: SparkSession, data_dir: str, *, silver_dir: str | None = None
) -> DataFrame:
    """Upsert the trade figures extracted from the sheets, replacing previously loaded reports in full.

    If the table does not exist yet, it is first initialized from the previous loads.
    """
    existing_facts = (
        read_input(spark, data_dir, "trade_facts")
        .distinct()
        .withColumn("origin", F.lit("kept"))
    )
    new_facts = TRADE.from_facts(
        extraction.extract(read_sheets(spark, data_dir), TRADE.layouts),
        WORKBOOK_COLUMNS,
    )
    new_facts = new_facts.drop("layout").withColumn("origin", F.lit("loaded"))
    path = f"{resolve_output_dir(spark, silver_dir, 'silver')}/trade_loads"
    table = Table(spark, path, new_facts.schema, REPORT_PERIOD, ["archive_id"])
    table.create(existing_facts)
    table.replace(new_facts, ["archive_id", *REPORT_PERIOD])
    return table.read()
