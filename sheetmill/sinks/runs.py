"""Numbered job runs, tracked with marker files so that an interrupted run can be resumed."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from sheetmill.location import Location

_FINISHED = "finished"


@dataclass(frozen=True)
class ResumableRun:
    """A job run that records its completed steps."""

    number: int
    folder: Location

    def has_done(self, step: str) -> bool:
        """Return whether the step has completed, including before an interruption."""
        return (self.folder / step).exists()

    def mark_done(self, step: str) -> None:
        """Record that the step is complete."""
        (self.folder / step).create()


def resolve_run_number(spark: SparkSession, job_dir: str) -> int:
    """Return the last run's number if it is unfinished, otherwise the next number. Numbering starts at 1."""
    runs_dir = Location(spark, f"{job_dir}/runs")
    last_run_number = max(
        (int(run_dir.name) for run_dir in runs_dir.children()), default=1
    )
    return (
        last_run_number + 1
        if (runs_dir / str(last_run_number) / _FINISHED).exists()
        else last_run_number
    )


@contextmanager
def current_run(spark: SparkSession, job_dir: str) -> Iterator[ResumableRun]:
    """Start or resume a run, and mark it finished if the context exits without an error."""
    run_number = resolve_run_number(spark, job_dir)
    run = ResumableRun(run_number, Location(spark, f"{job_dir}/runs/{run_number}"))
    yield run
    run.mark_done(_FINISHED)
