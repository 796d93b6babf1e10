"""The silver store: the GDP, trade and investment tables extracted from workbook files."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheetmill.layouts.datasets import FACT_COLUMNS, SILVER_DATASETS, Dataset
from sheetmill.operators import objects
from sheetmill.operators.file_extraction import extract_files
from sheetmill.operators.relational import get_latest_per_key, join_skewed, union_all
from sheetmill.schemas import FILE_SCHEMA, FILE_KEY, REPORT_PERIOD
from sheetmill.scratch import staging
from sheetmill.session import run_concurrently
from sheetmill.sinks.table import Table

_FILE_COLUMNS = (*FILE_KEY, *REPORT_PERIOD)
_YEAR_PARTITION = ("report_year",)

REJECT_SCHEMA = "item string, reason string, detail string"
DAMAGED_SHEET_SCHEMA = "sheet_idx int, sheet_name string, detail string"


def file_table(
    spark: SparkSession,
    folder: str,
    name: str,
    columns: str,
    partition_by: Sequence[str] = _YEAR_PARTITION,
) -> Table:
    """Return a table whose leading columns are the key and report period of each row's source file."""
    return Table(
        spark,
        f"{folder}/{name}",
        StructType.fromDDL(f"{FILE_SCHEMA}, {columns}"),
        partition_by,
        FILE_KEY,
    )


class SilverStore:
    """One table per dataset, partitioned by report period, plus error and audit tables.

    ``rejects`` lists invalid files and missing tables, ``damaged_sheets`` lists required sheets that
    could not be decoded, and ``ledger`` records the writes that :meth:`catch_up` has processed.
    """

    def __init__(
        self,
        spark: SparkSession,
        silver_dir: str,
        datasets: Sequence[Dataset] = SILVER_DATASETS,
    ):
        make_table = partial(file_table, spark, silver_dir)
        self.spark = spark
        self.folder = silver_dir
        self.tables = {
            dataset: make_table(dataset.name, dataset.columns, REPORT_PERIOD)
            for dataset in datasets
        }
        self.rejects = make_table("rejects", REJECT_SCHEMA)
        self.damaged_sheets = make_table("damaged_sheets", DAMAGED_SHEET_SCHEMA)
        self.ledger = make_table(
            "ledger", "put_id bigint, stored_at timestamp_ntz, run int"
        )

    def facts(self) -> DataFrame:
        """Union all dataset tables into a common schema, filling missing columns with null."""
        facts_df = union_all(
            dataset.to_facts(table.read()) for dataset, table in self.tables.items()
        )
        return facts_df.select(
            *_FILE_COLUMNS, *(name for name in FACT_COLUMNS if name in facts_df.columns)
        )

    def written(self, dataset: Dataset) -> DataFrame:
        """Read a dataset's table. Raises ``FileNotFoundError`` if the table is missing."""
        if not self.tables[dataset].exists():
            raise FileNotFoundError(
                f"there is no {dataset.name} table in {self.folder}"
            )
        return self.tables[dataset].read()

    def with_editions(self, dataset: Dataset) -> DataFrame:
        """Read a dataset's table with the ``workbook_id`` and ``loaded_at`` columns the series operators need.

        Both come from the file's latest logged write. Files without one, such as crawled files, get a hash
        of the file key as ``workbook_id`` and a null ``loaded_at``.
        """
        latest_df = get_latest_per_key(
            self.ledger.read().select(*FILE_KEY, *objects.WRITE_ORDER),
            FILE_KEY,
            objects.WRITE_ORDER,
        )
        editions_df = latest_df.withColumnsRenamed(
            {"put_id": "workbook_id", "stored_at": "loaded_at"}
        )
        facts_df = join_skewed(
            self.tables[dataset].read(), editions_df, FILE_KEY, "left"
        )
        return facts_df.withColumn(
            "workbook_id", F.coalesce("workbook_id", F.xxhash64(*FILE_KEY))
        )

    def row_counts(self) -> DataFrame:
        """Count the rows per dataset for each file that has facts."""
        count_exprs = [
            F.count_if(F.col("dataset") == dataset.name).alias(f"{dataset.name}_rows")
            for dataset in self.tables
        ]
        return self.facts().groupBy(*FILE_KEY).agg(*count_exprs)

    def file_summary(self) -> DataFrame:
        """Return the latest write, run number, ``rewritten`` flag and row counts for each file in the ledger."""
        latest_df = get_latest_per_key(
            self.ledger.read(),
            FILE_KEY,
            objects.WRITE_ORDER,
            rewritten=F.count("*") > 1,
        )
        counts_df = self.row_counts()
        return (
            latest_df.select(*FILE_KEY, "put_id", "run", "rewritten")
            .join(counts_df, list(FILE_KEY), "left")
            .fillna(0)
        )

    def rebuild(self, files_df: DataFrame, writes_df: DataFrame | None = None) -> None:
        """Fully refresh the store from ``files_df``, which must have the file key, report period and ``content``.

        Pass the files' logged writes as ``writes_df`` to seed the ledger so :meth:`catch_up` can continue from them.
        """
        self.ledger.clear()
        self._extract(files_df, Table.overwrite)
        if writes_df is not None:
            self.ledger.append(writes_df.withColumn("run", F.lit(0)))

    def replace(self, files_df: DataFrame, keys: DataFrame) -> None:
        """Replace all rows for ``keys`` (file keys with their report periods) with rows extracted from ``files_df``."""
        self._extract(files_df, partial(Table.replace, on=FILE_KEY, keys=keys))

    def catch_up(self, writes_df: DataFrame, run_number: int) -> None:
        """Incrementally extract the logged writes that are newer than the ledger's latest entry for their key.

        Each write replaces all existing rows for its key. The ledger is updated last, so after an
        interruption the same files are reprocessed and any partially written facts are replaced.
        """
        listing_df = objects.list_files(writes_df)
        with staging() as stage:
            pending_df = stage(
                objects.filter_new_writes(
                    listing_df, self.ledger.matching(listing_df, FILE_KEY)
                )
            )
            if not pending_df.isEmpty():
                self.replace(objects.load_files(writes_df, pending_df), pending_df)
                self.ledger.append(pending_df.withColumn("run", F.lit(run_number)))

    def _extract(
        self, files_df: DataFrame, write_fn: Callable[[Table, DataFrame], None]
    ) -> None:
        layouts = [layout for dataset in self.tables for layout in dataset.layouts]
        with extract_files(files_df, layouts) as result:
            outputs = [
                (table, dataset.from_facts(result.facts, _FILE_COLUMNS))
                for dataset, table in self.tables.items()
            ]
            outputs += [
                (self.rejects, result.rejects),
                (self.damaged_sheets, result.damaged_sheets),
            ]
            run_concurrently(
                self.spark, *(partial(write_fn, table, df) for table, df in outputs)
            )
