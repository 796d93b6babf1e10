"""Move misfiled workbooks to their stated report period and sync the silver store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheetmill.functions.addresses import bronze_key, parse_path_period
from sheetmill.functions.periods import MONTH_YEAR_SEPARATOR
from sheetmill.operators import editions, objects
from sheetmill.operators.relational import (
    broadcast_if_small,
    join_skewed,
    alias_columns,
)
from sheetmill.plans.lake.silver import pages_to_silver
from sheetmill.schemas import FILE_SCHEMA, FILE_KEY, REPORT_PERIOD
from sheetmill.scratch import resolve_output_dir, stage
from sheetmill.sinks.bronze import OBJECT_SCHEMA, BronzeStore, object_table
from sheetmill.sinks.runs import current_run, resolve_run_number
from sheetmill.sinks.silver import SilverStore
from sheetmill.sinks.table import Table
from sheetmill.sources import workbooks

_OLD_KEY = ["archive_id", "old_path"]
_MOVE_SCHEMA = "old_path string, action string"
_ORIGIN_SCHEMA = "title string, article_url string, attachment_url string"


def refile_workbooks(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Build the lake from the fetched pages if it is not built yet, then repair it with ``refile_lake``."""
    lake_dir = resolve_output_dir(spark, lake_dir, "lake")
    if resolve_run_number(spark, lake_dir) == 1:
        pages_to_silver(spark, data_dir, lake_dir=lake_dir)
    return refile_lake(spark, lake_dir)


def refile_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move misfiled workbooks in the lake at DATA_DIR and return the action taken for each object."""
    return Repair(spark, f"{data_dir}/bronze", f"{data_dir}/silver").run()


class Repair:
    """A resumable repair of a bronze store and its downstream silver store.

    The plan and a copy of every object to be relocated are persisted first. Later steps are idempotent
    and use only these as input, so an interruption loses no data and a restart creates no duplicate facts.
    """

    def __init__(self, spark: SparkSession, bronze_dir: str, silver_dir: str):
        def make_table(name: str, schema_ddl: str, *partition_by: str) -> Table:
            return Table(
                spark,
                f"{self.folder}/{name}",
                StructType.fromDDL(schema_ddl),
                partition_by,
            )

        self.spark = spark
        self.folder = f"{bronze_dir}/repairs"
        self.bronze = BronzeStore(spark, bronze_dir)
        self.silver = SilverStore(spark, silver_dir)
        self.plan = make_table("plan", f"{FILE_SCHEMA}, sha256 string, {_MOVE_SCHEMA}")
        self.in_transit = make_table(
            "in_transit", f"{OBJECT_SCHEMA}, {_MOVE_SCHEMA}, {_ORIGIN_SCHEMA}"
        )
        self.moves = make_table(
            "moves", f"{FILE_SCHEMA}, sha256 string, {_MOVE_SCHEMA}, run int", "run"
        )
        self.quarantine = object_table(spark, f"{bronze_dir}/quarantine")

    def run(self) -> DataFrame:
        """Run or resume the repair. Returns one row per original object: 'kept', 'moved' or 'set_aside'."""
        with current_run(self.spark, self.folder) as run:
            if not run.has_done("planned"):
                self.plan.overwrite(plan_moves(self.bronze.read(), self._misfiled()))
                self.in_transit.overwrite(self._leaving_objects())
                run.mark_done("planned")
            if not run.has_done("moved"):
                self._move()
                self.moves.replace(
                    self._leaving().withColumn("run", F.lit(run.number)),
                    [*_OLD_KEY, "run"],
                )
                run.mark_done("moved")
            self.in_transit.clear()
        return self._outcome()

    def _misfiled(self) -> DataFrame:
        files = objects.repartition_for_decoding(
            self.bronze.report_files().select(*FILE_KEY, *REPORT_PERIOD, "content")
        )
        return editions.find_misfiled_workbooks(
            workbooks.get_sheet_rows(
                workbooks.decode_workbooks(files, containing=MONTH_YEAR_SEPARATOR)
            )
        )

    def _leaving(self) -> DataFrame:
        return self.plan.read().filter(F.col("action") != "kept")

    def _leaving_objects(self) -> DataFrame:
        def key_by_old_path(df: DataFrame) -> DataFrame:
            return df.drop(*REPORT_PERIOD, "sha256").withColumnRenamed(
                "path", "old_path"
            )

        relocations = stage(
            self._leaving().join(
                key_by_old_path(self.bronze.origins.read()), _OLD_KEY, "left"
            )
        )
        hinted_relocations = broadcast_if_small(
            relocations, F.octet_length(F.to_json(F.struct("*")))
        )
        return key_by_old_path(self.bronze.read()).join(hinted_relocations, _OLD_KEY)

    def _move(self) -> None:
        in_transit = self.in_transit.read()
        if in_transit.isEmpty():
            return
        source_objects = in_transit.withColumns(
            {"path": F.col("old_path"), **parse_path_period("old_path")}
        )
        moved_objects = in_transit.filter(F.col("action") == "moved")
        affected_keys = stage(
            source_objects.unionByName(moved_objects).select(*FILE_KEY, *REPORT_PERIOD)
        )
        self.quarantine.replace(
            source_objects.filter(F.col("action") == "set_aside"), [*FILE_KEY, "sha256"]
        )
        self.bronze.objects.replace(moved_objects, FILE_KEY, affected_keys)
        self.bronze.origins.replace(
            moved_objects.filter(F.isnotnull("article_url")), FILE_KEY, affected_keys
        )
        self.silver.replace(
            objects.repartition_for_decoding(moved_objects), affected_keys
        )

    def _outcome(self) -> DataFrame:
        """Return the plan joined with the stores' current checksums and row counts."""
        plan = self.plan.read()
        stored_objects = plan.drop("sha256").join(
            self.bronze.read().select(*FILE_KEY, "sha256"), list(FILE_KEY)
        )
        quarantined = self.quarantine.read().withColumnRenamed("path", "old_path")
        quarantined_moves = plan.filter(F.col("action") == "set_aside").join(
            quarantined, [*_OLD_KEY, "sha256"], "left_semi"
        )
        row_counts = self.silver.row_counts()
        summary = stored_objects.join(row_counts, list(FILE_KEY), "left").unionByName(
            quarantined_moves, allowMissingColumns=True
        )
        count_cols = row_counts.drop(*FILE_KEY).columns
        return summary.select(
            *_OLD_KEY, "action", "path", *REPORT_PERIOD, "sha256", *count_cols
        ).fillna(0, count_cols)


def plan_moves(stored_objects: DataFrame, misfiled: DataFrame) -> DataFrame:
    """Return each stored object's ``old_path``, ``action``, and new key and period (null if quarantined).

    All moves apply together, so a vacated key can be reused. When several objects have the same target,
    the one already at that key takes precedence, followed by the one from the latest period.
    """
    corrected_paths = misfiled.select(
        *FILE_KEY, bronze_key("printed_year", "printed_month", "path").alias("target")
    )
    candidates = stored_objects.drop("content").join(
        corrected_paths, list(FILE_KEY), "left"
    )
    candidates = stage(candidates.withColumn("target", F.coalesce("target", "path")))
    is_at_target = F.col("path") == F.col("target")
    priority = F.struct(is_at_target.alias("stays"), *REPORT_PERIOD, "path")
    winners = candidates.groupBy("archive_id", "target").agg(
        F.max(priority)["path"].alias("winner")
    )

    is_winner = F.col("path") == F.col("winner")
    action = (
        F.when(is_at_target, "kept").when(is_winner, "moved").otherwise("set_aside")
    )
    move_cols = alias_columns(
        old_path=F.col("path"), action=action, path=F.when(is_winner, F.col("target"))
    )
    moves = join_skewed(candidates, winners, ["archive_id", "target"]).select(
        "archive_id", "sha256", *move_cols
    )
    return moves.withColumns(parse_path_period("path"))
