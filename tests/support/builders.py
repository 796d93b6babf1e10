"""Builders for small test inputs: sheets, workbook files, HTML pages and input table directories."""

import io
import zipfile
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheetmill.schemas import INPUT_SCHEMAS

Sheet = tuple[str, list[list]]

KEY_PREFIX = "economic_report_excel_files"
REPORT_TITLE = "Báo cáo tình hình kinh tế - xã hội"
SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def at(minutes: float = 0) -> datetime:
    return datetime(2025, 3, 1) + timedelta(minutes=minutes)


def build_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from tuples in the input schema's column order. Requires an active SparkSession."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def build_input_df(spark, table_name: str, rows: list[tuple]):
    return spark.createDataFrame(
        build_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_inputs(data_dir: Path, **tables: list[tuple]) -> str:
    """Write each input table as a single Parquet file. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            build_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def append_input_file(data_dir: Path, table_name: str, rows: list[tuple]) -> str:
    """Append one Parquet file to an input table stored as a directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        build_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(data_dir)


def cell(value):
    if value is None or isinstance(value, dict):
        return value
    if isinstance(value, str):
        return {"kind": "text", "text": value, "num": None}
    return {
        "kind": "bool" if isinstance(value, bool) else "number",
        "text": None,
        "num": float(value),
    }


def sheet_rows(
    period: tuple[int, int], *sheets: Sheet, workbook=1, archive=1, loaded=0
) -> list[tuple]:
    """Build the ``sheet_rows`` records for one workbook from (sheet name, rows of Python values) pairs."""
    return [
        (
            workbook,
            archive,
            *period,
            at(loaded),
            sheet_idx,
            name,
            row_idx,
            [cell(value) for value in row],
        )
        for sheet_idx, (name, rows) in enumerate(sheets)
        for row_idx, row in enumerate(rows)
    ]


def build_zip(members: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def build_xlsx_from_xml(*sheets: tuple[str, str], **parts: str) -> bytes:
    """Build an XLSX workbook from (sheet name, row XML) pairs. Worksheet files are numbered in reverse order."""
    members = {f"xl/{name}.xml": text for name, text in parts.items()}
    rels_xml = "".join(
        f'<Relationship Id="{name}" Type="{RELATIONSHIPS_NS}/{name}" Target="{name}.xml"/>'
        for name in parts
    )
    sheets_xml = ""
    for n, (name, rows_xml) in enumerate(sheets):
        target = f"worksheets/sheet{len(sheets) - n}.xml"
        members[f"xl/{target}"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        rels_xml += f'<Relationship Id="r{n}" Type="{RELATIONSHIPS_NS}/worksheet" Target="{"/xl/" * (n % 2)}{target}"/>'
        sheets_xml += f'<sheet name={quoteattr(name)} sheetId="{9 - n}" r:id="r{n}"/>'
    members["xl/workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    members["xl/_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    return build_zip(members)


def xlsx(*sheets: Sheet) -> bytes:
    """Build an XLSX workbook from (sheet name, rows) pairs. Cells are strings, numbers or None."""

    def build_cell_xml(value) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return f"<c><v>{value}</v></c>" if type(value) in (int, float) else "<c/>"

    return build_xlsx_from_xml(
        *(
            (
                name,
                "".join(
                    f"<row>{''.join(map(build_cell_xml, row))}</row>" for row in rows
                ),
            )
            for name, rows in sheets
        )
    )


def build_exports_workbook(**values: float) -> bytes:
    """Build a workbook containing only export values for the given products."""
    return xlsx(
        (
            "XK",
            [
                ["Mặt hàng chủ yếu"],
                *([None, product, None, value] for product, value in values.items()),
            ],
        )
    )


def build_listing_page(*posts: tuple[str | None, str | None]) -> str:
    """Build an HTML listing page from (title, link) pairs. Either value may be None."""
    items = [
        (f'<a href="{link}">xem</a>' if link else "")
        + (f"<h3>{title}</h3>" if title else "")
        for title, link in posts
    ]
    return f'<div class="archive-container">{"".join(f"<div>{item}</div>" for item in items)}</div><h3>Khác</h3>'


def build_article_page(*links: str) -> str:
    return "".join(f'<li><a href="{link}">Tải về</a>' for link in links)
