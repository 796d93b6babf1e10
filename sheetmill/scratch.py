"""Staging tables in the cluster's shared checkpoint directory.

Expensive, reused results are materialized there as Parquet. Unlike a cached DataFrame, a staging
table survives executor loss, truncates the lineage, and gives the optimizer accurate size statistics.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from sheetmill.location import WorkFolder
from sheetmill.session import SKEW_SETTINGS, default_settings, get_local_scratch_dir

log = logging.getLogger(__name__)

Stage = Callable[[DataFrame], DataFrame]

_WRITE_SETTINGS = {
    **SKEW_SETTINGS,
    # Shuffle files are not reused once the table is written, so delete them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches sent to Python are held off-heap by both the executor and its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8MB",
}


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        checkpoint_dir.rstrip("/") if checkpoint_dir else get_local_scratch_dir(spark)
    )


def resolve_output_dir(spark: SparkSession, chosen: str | None, purpose: str) -> str:
    """Return the output directory ``chosen`` if given, otherwise a new directory under the scratch root."""
    if chosen:
        return chosen.rstrip("/")
    output_dir = WorkFolder(spark, get_scratch_root(spark), purpose).uri
    log.info("no output folder given; writing to %s", output_dir)
    return output_dir


def written(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new directory and return a DataFrame that reads from it."""
    with default_settings(rows.sparkSession, _WRITE_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in a staging table that is deleted when the application exits."""
    staging_dir = _create_stage_folder(rows.sparkSession)
    staged_df = written(rows, staging_dir.uri)
    staging_dir.remove_at_exit()
    return staged_df


@contextmanager
def staging() -> Iterator[Stage]:
    """Yield a variant of :func:`stage` whose tables are deleted when the context exits."""
    with ExitStack() as cleanup:

        def stage_scoped(rows: DataFrame) -> DataFrame:
            staging_dir = _create_stage_folder(rows.sparkSession)
            cleanup.callback(staging_dir.remove)
            return written(rows, staging_dir.uri)

        yield stage_scoped


def make_iterative_stager() -> Stage:
    """Return a variant of :func:`stage` for loops, which deletes each table once the next is written."""
    previous_dirs: list[WorkFolder] = []

    def stage_iteration(rows: DataFrame) -> DataFrame:
        staging_dir = _create_stage_folder(rows.sparkSession)
        staged_df = written(rows, staging_dir.uri)
        staging_dir.remove_at_exit()
        if previous_dirs:
            previous_dirs.pop().remove()
        previous_dirs.append(staging_dir)
        return staged_df

    return stage_iteration


def _create_stage_folder(spark: SparkSession) -> WorkFolder:
    return WorkFolder(spark, get_scratch_root(spark), "stage")
