"""Decode a DataFrame of workbook files into sheet lists and sheet rows, in parallel across files.

The input holds the file bytes in ``content``; its other columns are passed through to every output row.
An invalid file or sheet produces an error row instead of failing the job.
"""

import re
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheetmill.functions.text import KEY_LETTERS
from sheetmill.schemas import CELLS_TYPE
from sheetmill.sources import xlsx

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEGACY_XLS_SIGNATURE = bytes.fromhex("D0CF11E0")
_ROWS_PER_BATCH = 4096


def inspect_workbooks(files_df: DataFrame) -> DataFrame:
    """Return the ``status``, ``detail`` and ``sheet_names`` of each file without reading any cells.

    The status depends only on the file content: 'ok', 'empty', 'legacy_xls' or 'unreadable'.
    """
    return _flat_map_files(
        files_df,
        _inspect_workbook,
        "status string, detail string, sheet_names array<string>",
    )


def decode_workbooks(
    files_df: DataFrame,
    *,
    sheet_idx: int | None = None,
    name_keys: Column | None = None,
    width: int = xlsx.MAX_COLS,
    containing: str | None = None,
) -> DataFrame:
    """Decode files into one row per sheet row, up to each sheet's last non-empty row.

    Each file also produces one file-level ``status`` row with null sheet columns. A sheet with missing or
    malformed XML produces only a 'damaged_sheet' row, and a sheet with invalid cells produces its valid
    cells plus a 'lost_cells' row. Use :func:`get_sheet_rows` and :func:`get_decode_failures` to separate
    data from errors.

    Spark cannot push filters down into Python, so the caller passes them explicitly: ``sheet_idx`` selects
    a single sheet, ``name_keys`` is a per-file regex matched against normalized sheet names, and ``width``
    limits the number of columns. Excluded sheets are not decompressed. If ``containing`` is set, only text
    cells that contain it are kept and the rest are blank; rows without a match are neither returned nor
    checked for lost cells.
    """
    schema_ddl = f"status string, detail string, sheet_idx int, sheet_name string, row_idx int, cells {CELLS_TYPE}"
    decode = partial(
        _decode_workbook, only_sheet=sheet_idx, width=width, containing=containing
    )
    return _flat_map_files(
        files_df,
        decode,
        schema_ddl,
        name_keys=F.lit("") if name_keys is None else name_keys,
    )


def get_sheet_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the sheet rows from the output of :func:`decode_workbooks`."""
    return decoded_df.filter(F.col("row_idx").isNotNull()).drop("status", "detail")


def get_decode_failures(decoded_df: DataFrame) -> DataFrame:
    """Return the unreadable files, damaged sheets and lost cells from the output of :func:`decode_workbooks`."""
    return (
        decoded_df.filter(F.col("status") != "ok")
        .drop("row_idx", "cells")
        .withColumnRenamed("status", "reason")
    )


def _flat_map_files(
    df: DataFrame,
    map_fn: Callable[..., Iterable[tuple]],
    schema_ddl: str,
    **extra_cols: Column,
) -> DataFrame:
    """Replace ``content`` with the rows ``map_fn`` generates from it and ``extra_cols``, in batches of bounded size."""
    input_cols = ["content", *extra_cols]
    result_schema = StructType.fromDDL(schema_ddl)
    arrow_fields = to_arrow_schema(result_schema)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough_batch, input_batch = batch.drop_columns(
                input_cols
            ), batch.select(input_cols)
            # A batch may hold thousands of files, so copy them into Python one at a time.
            files = (input_batch.slice(i, 1).to_pylist()[0] for i in range(len(batch)))
            rows = ((i, *row) for i, file in enumerate(files) for row in map_fn(**file))
            for chunk in batched(rows, _ROWS_PER_BATCH):
                file_indices, *values = zip(*chunk)
                output = passthrough_batch.take(pa.array(file_indices))
                for field, column in zip(arrow_fields, values):
                    output = output.append_column(field, pa.array(column, field.type))
                yield output

    return df.withColumns(extra_cols).mapInArrow(
        flat_map_batches, StructType([*df.drop("content").schema, *result_schema])
    )


def _try_open_workbook(
    content: bytes | None,
) -> tuple[xlsx.Workbook | None, str, str | None]:
    if not content:
        return None, "empty", "the file has no bytes"
    if content.startswith(_LEGACY_XLS_SIGNATURE):
        return None, "legacy_xls", "the file is in the old binary format"
    try:
        return xlsx.Workbook(content), "ok", None
    except Exception as error:
        return None, "unreadable", _describe_read_error(error)


def _inspect_workbook(content: bytes | None) -> Iterator[tuple]:
    workbook, status, detail = _try_open_workbook(content)
    yield status, detail, workbook.sheet_names if workbook else None


def _decode_workbook(
    content: bytes | None,
    name_keys: str,
    only_sheet: int | None,
    width: int,
    containing: str | None,
) -> Iterator[tuple]:
    workbook, status, detail = _try_open_workbook(content)
    yield status, detail, None, None, None, None
    for sheet_idx, sheet_name in enumerate(workbook.sheet_names if workbook else ()):
        if only_sheet not in (None, sheet_idx) or not re.match(
            name_keys, _normalize_sheet_name(sheet_name)
        ):
            continue
        try:
            rows, num_lost_cells = workbook.sheet(sheet_idx, containing)
        except Exception as error:
            yield "damaged_sheet", _describe_read_error(
                error
            ), sheet_idx, sheet_name, None, None
            continue
        if num_lost_cells:
            yield "lost_cells", f"{num_lost_cells} cells have an impossible value or address", sheet_idx, sheet_name, None, None
        next_row_idx = 0
        for populated_row_idx, cells in rows:
            for row_idx in range(
                populated_row_idx if containing else next_row_idx, populated_row_idx + 1
            ):
                yield "ok", None, sheet_idx, sheet_name, row_idx, (
                    cells[:width] if row_idx == populated_row_idx else []
                )
            next_row_idx = populated_row_idx + 1


def _normalize_sheet_name(name: str) -> str:
    return re.sub("[^a-z]+", "", "".join(KEY_LETTERS.get(char, char) for char in name))


def _describe_read_error(error: Exception) -> str:
    """Format an exception raised while reading a file. ``MemoryError`` is re-raised, as it does not indicate corruption."""
    if isinstance(error, MemoryError):
        raise error
    return f"{type(error).__name__}: {error}"
