"""Extract facts from workbook files and record every file that fails fully or partially."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.layouts.spec import Layout, required_sheet_width, sheet_name_key_pattern
from sheetmill.operators.extraction import Extraction
from sheetmill.operators.relational import alias_columns, union_all
from sheetmill.schemas import FILE_KEY, REPORT_PERIOD
from sheetmill.scratch import staging
from sheetmill.sources.workbooks import get_decode_failures, decode_workbooks


@dataclass(frozen=True)
class FileExtraction:
    """Extraction results for a set of files. Every file has facts, rejects, or both."""

    facts: DataFrame
    rejects: DataFrame
    damaged_sheets: DataFrame


@contextmanager
def extract_files(
    files: DataFrame, *passes: Sequence[Layout]
) -> Iterator[FileExtraction]:
    """Decode the files once and apply each pass's layouts. Results are valid only inside the ``with`` block.

    ``files`` has one row per key, with its report period and ``content``.
    """
    layouts = [layout for pass_layouts in passes for layout in pass_layouts]
    content = F.when(F.isnotnull("report_year"), F.col("content"))
    decoder_input = files.select(*FILE_KEY, *REPORT_PERIOD, content.alias("content"))
    with staging() as stage:
        decoded = stage(
            decode_workbooks(
                decoder_input,
                name_keys=sheet_name_key_pattern(layouts),
                width=required_sheet_width(layouts),
            )
        )
        # Each valid file has a file-level row, so a workbook with no cells still has its tables reported as missing.
        valid_rows = decoded.filter(F.col("status") == "ok").drop("status", "detail")
        failures = get_decode_failures(decoded)
        extractions = [
            Extraction(
                valid_rows, pass_layouts, FILE_KEY, rows_repeat=False, stage=stage
            )
            for pass_layouts in passes
        ]
        facts = [stage(extraction.facts()) for extraction in extractions]
        yield FileExtraction(
            facts=union_all(facts),
            rejects=union_all(
                [
                    _get_file_rejects(failures),
                    *map(Extraction.missing_tables, extractions, facts),
                ]
            ),
            damaged_sheets=failures.filter(F.isnotnull("sheet_idx")),
        )


def _get_file_rejects(failures: DataFrame) -> DataFrame:
    """Return file-level rejects. Files without a period are included because their content is nulled before decoding."""
    has_period = F.isnotnull("report_year")
    reject_cols = alias_columns(
        item=F.lit("file"),
        reason=F.when(has_period, F.col("reason")).otherwise("bad_path"),
        detail=F.when(has_period, F.col("detail")).otherwise(
            "the key gives no year and month"
        ),
    )
    return failures.filter(F.isnull("sheet_idx")).select(
        *FILE_KEY, *REPORT_PERIOD, *reject_cols
    )
