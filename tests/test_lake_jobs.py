"""Tests that compare workbook decoding jobs with a reference decoder followed by the extractors' equivalent SQL."""

import re
import unicodedata

import pytest

from sheetmill.plans import equivalent_sql
from sheetmill.plans.lake import bronze, further, silver
from sheetmill.plans.streams.jobs import stream_extract_all
from tests.support import plain_workbook
from tests.support.builders import build_arrow_table, sheet_rows
from tests.support.oracle import Oracle, assert_matches_relation, assert_same_rows

FACT_COLUMNS = "dataset, series, layout, row_pos, vintage, year, quarter, month, label, quantity, value, unit"


class FileTables:
    """Test oracle that loads workbooks into a ``files`` table and replaces ``sheet_rows`` with their decoded sheets."""

    def __init__(self, data_dir: str, listing: str):
        self.oracle = Oracle(data_dir)
        self.oracle.db.execute(
            f"CREATE TABLE files AS SELECT row_number() OVER () AS workbook_id, * FROM ({listing})"
        )
        self.opened, rows = {}, []
        columns = "workbook_id, archive_id, path, report_year, report_month, content"
        for workbook_id, archive_id, path, year, month, content in self.oracle.rows(
            f"SELECT {columns} FROM files"
        ):
            _, sheets = self.opened[archive_id, path] = plain_workbook.read(content)
            if year is not None:
                grids = [
                    (name, plain_workbook.cells_to_rows(cells))
                    for name, cells in sheets
                ]
                rows += sheet_rows(
                    (year, month), *grids, workbook=workbook_id, archive=archive_id
                )
        self.oracle.define(
            "sheet_rows", rows, build_arrow_table("sheet_rows", []).schema
        )

    def sheets(self):
        for key, (_, sheets) in self.opened.items():
            yield from (
                (key, sheet_idx, name, cells)
                for sheet_idx, (name, cells) in enumerate(sheets)
            )

    def select(self, columns: str, source_sql: str):
        return self.oracle.db.sql(
            f"SELECT archive_id, path, {columns} FROM ({source_sql}) NATURAL JOIN files"
        )

    def facts(self, *extra_columns: str):
        projections = {
            "gdp": "'gdp' AS dataset, price_basis AS series, sector AS label",
            "trade": "'trade' AS dataset, flow AS series, product AS label",
            "investment_by_title": "'investment' AS dataset, 'investment' AS series, investment_type AS label, "
            "'investment_by_title' AS layout",
        }
        queries = (
            f"SELECT *, {columns} FROM ({equivalent_sql.build_query(name)})"
            for name, columns in projections.items()
        )
        columns = ", ".join(["report_year, report_month", FACT_COLUMNS, *extra_columns])
        return self.select(columns, " UNION ALL BY NAME ".join(queries))

    def rejects(self) -> list[tuple]:
        rejects = self.select(
            "item, reason", equivalent_sql.build_query("sheet_rejects")
        ).fetchall()
        files_without_rows_sql = "SELECT archive_id, path, report_month FROM files ANTI JOIN sheet_rows USING (workbook_id)"
        for archive_id, path, month in self.oracle.rows(files_without_rows_sql):
            status = self.opened[archive_id, path][0] if month else "bad_path"
            items = (
                ["file"]
                if status != "ok"
                else ["import", "export"] + ["gdp", "investment"] * (month % 3 == 0)
            )
            rejects += [
                (archive_id, path, item, status if item == "file" else "no_sheet")
                for item in items
            ]
        return rejects


@pytest.fixture(scope="module")
def stored(data_dir) -> FileTables:
    listing_sql = equivalent_sql.build_query("list_files")
    return FileTables(
        data_dir,
        f"SELECT f.*, content FROM ({listing_sql}) f JOIN bronze_objects USING (put_id)",
    )


@pytest.fixture(scope="module")
def crawled(data_dir) -> FileTables:
    return FileTables(data_dir, equivalent_sql.build_query("crawled_objects"))


def test_workbook_scan(spark, data_dir, stored):
    expected = []
    for archive_id, path, digest in stored.oracle.rows(
        "SELECT archive_id, path, sha256(content) FROM files"
    ):
        status, sheets = stored.opened[archive_id, path]
        expected.append(
            (archive_id, path, status, len(sheets) if status == "ok" else None, digest)
        )
    assert_same_rows(bronze.workbook_scan(spark, data_dir).collect(), expected)


def test_sheet_catalog(spark, data_dir, stored):
    expected = [(*key, sheet_idx, name) for key, sheet_idx, name, _ in stored.sheets()]
    assert_same_rows(bronze.sheet_catalog(spark, data_dir).collect(), expected)


def test_sheet_scan_and_reject_log(spark, data_dir, stored, tmp_path):
    expected = [
        (*key, sheet_idx, *position, name, *cell.values())
        for key, sheet_idx, name, cells in stored.sheets()
        for position, cell in (cells or {}).items()
    ]
    assert_same_rows(
        bronze.sheet_scan(spark, data_dir, out_dir=str(tmp_path)).collect(), expected
    )

    expected_rejects = [
        (*key, status, None)
        for key, (status, _) in stored.opened.items()
        if status != "ok"
    ]
    expected_rejects += [
        (*key, "damaged_sheet", sheet_idx)
        for key, sheet_idx, _, cells in stored.sheets()
        if cells is None
    ]
    for rejects_df in (
        spark.read.parquet(f"{tmp_path}/decode_rejects"),
        bronze.reject_log(spark, data_dir),
    ):
        assert_same_rows(
            rejects_df.select("archive_id", "path", "reason", "sheet_idx").collect(),
            expected_rejects,
        )


@pytest.mark.parametrize("wanted", [0, 2])
def test_sheet_at_index(spark, data_dir, stored, wanted):
    expected = [
        (*key, row_idx, name, [cell and tuple(cell.values()) for cell in row])
        for key, sheet_idx, name, cells in stored.sheets()
        if sheet_idx == wanted
        for row_idx, row in enumerate(plain_workbook.cells_to_rows(cells))
    ]
    assert_same_rows(
        bronze.sheet_at_index(spark, data_dir, sheet_idx=wanted).collect(), expected
    )


def test_trade_from_files(spark, data_dir, stored):
    columns = "report_year, report_month, layout, flow, row_pos, vintage, year, month, product, quantity, value"
    assert_matches_relation(
        silver.trade_from_files(spark, data_dir),
        stored.select(columns, equivalent_sql.build_query("trade")),
    )


def test_bronze_trade_current(spark, data_dir, stored):
    facts_sql = f"""SELECT * REPLACE (put_id AS workbook_id), stored_at AS loaded_at
                FROM ({equivalent_sql.build_query("trade")}) NATURAL JOIN files"""
    current_sql = f"WITH trade_facts AS ({facts_sql}) SELECT * FROM ({equivalent_sql.build_query('trade_current')})"
    assert_matches_relation(
        silver.bronze_trade_current(spark, data_dir), stored.oracle.db.sql(current_sql)
    )


def get_reported_periods(files: FileTables) -> dict:
    latest_periods = {}
    for key, _, _, cells in files.sheets():
        sheet_text = unicodedata.normalize(
            "NFC", "|".join(cell["text"] or "" for cell in (cells or {}).values())
        ).lower()
        for month, year in re.findall(r"tháng (\d+)/(\d{4})", sheet_text):
            if int(month) <= 12:
                latest_periods[key] = max(
                    latest_periods.get(key, ()), (int(year), int(month))
                )
    return latest_periods


def test_further_tables_match_extraction_from_sheet_rows(spark, data_dir, stored):
    facts_df = further.extract_further_tables(spark, data_dir).drop(
        "report_year", "report_month"
    )
    projections = {
        "extract_by_layout": "layout, row_pos, measure, NULL, NULL, label, value",
        "investment_by_sheet_name": "'{name}', row_pos, vintage, year, quarter, investment_type, value",
    }
    for name, projection in projections.items():
        expected = stored.select(
            projection.format(name=name), equivalent_sql.build_query(name)
        ).fetchall()
        assert_same_rows(
            facts_df.filter(facts_df.dataset == name).drop("dataset").collect(),
            expected,
        )
