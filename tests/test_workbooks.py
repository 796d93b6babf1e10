"""Tests for workbook decoding using hand-written XML. The corrupt files are synthetic."""

from random import Random
from xml.etree.ElementTree import ParseError

import pytest
from pyspark.sql import functions as F

from sheetmill.layouts.datasets import SILVER_LAYOUTS
from sheetmill.layouts.spec import sheet_name_key_pattern
from sheetmill.sources import file_tree, workbooks
from sheetmill.sources.xlsx import Workbook
from tests.support.builders import (
    SPREADSHEET_NS,
    KEY_PREFIX,
    xlsx,
    build_xlsx_from_xml,
    build_zip,
)
from tests.support.spark import pick

SHARED_STRINGS_XML = f"""<sst xmlns="{SPREADSHEET_NS}"><si><t xml:space="preserve"> Gạo </t></si><si><t>N/A</t></si>
<si><r><rPr><b/></rPr><t>Ô </t></r><r><t>tô</t></r><rPh><t>oto</t></rPh></si></sst>"""
STYLES_XML = f"""<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>
<numFmt numFmtId="165" formatCode="[Red]0.0&quot; ty dong&quot;\\d"/><numFmt numFmtId="166" formatCode="[h]"/></numFmts>
<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>
<xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="166"/></cellXfs></styleSheet>"""


def decode_cells(rows_xml: str, styles: str = STYLES_XML) -> dict:
    rows, _ = Workbook(
        build_xlsx_from_xml(
            ("S", rows_xml), sharedStrings=SHARED_STRINGS_XML, styles=styles
        )
    ).sheet(0)
    return {
        row_idx: {col: cell for col, cell in enumerate(cells) if cell}
        for row_idx, cells in rows
    }


def files(spark, **contents: bytes):
    return spark.createDataFrame(list(contents.items()), "path string, content binary")


@pytest.mark.parametrize(
    ("xml", "expected"),
    [
        ('<c t="s"><v>0</v></c>', ("text", " Gạo ", None)),
        ('<c t="s"><v>2</v></c>', ("text", "Ô tô", None)),
        (
            '<c t="inlineStr"><is><r><t>a&amp;</t></r><r><t>b</t></r></is></c>',
            ("text", "a&b", None),
        ),
        ('<c t="inlineStr"><is><t> </t></is></c>', ("text", " ", None)),
        ('<c t="str"><f>TEXT(2018,"0")</f><v>2018</v></c>', ("text", "2018", None)),
        ("<c><f>SUM(A1:A9)</f><v>1.5E2</v></c>", ("number", None, 150.0)),
        ('<c s="3"><v>0</v></c>', ("number", None, 0.0)),
        ('<c s="1"><v>43196</v></c>', ("date", None, 43196.0)),
        ('<c s="2"><v>43196</v></c>', ("date", None, 43196.0)),
        ('<c s="4"><v>1.5</v></c>', ("date", None, 1.5)),
        ('<c t="d"><v>2018-04-06T12:00:00</v></c>', ("date", None, 43196.5)),
        ('<c t="d"><v>18:00:00</v></c>', ("date", None, 0.75)),
        (
            '<c t="inlineStr"><is><t>a_x000D_b_x005F_x000D_</t></is></c>',
            ("text", "a\rb_x000D_", None),
        ),
        (
            '<c t="str"><v>_xD83D__xDE00__xD83D_</v></c>',
            ("text", "😀\N{REPLACEMENT CHARACTER}", None),
        ),
        ('<c t="b"><v>0</v></c>', ("bool", None, 0.0)),
        ('<c t="e"><v>#DIV/0!</v></c>', None),
        ('<c t="s"><v>1</v></c>', None),
        ('<c t="inlineStr"><is><t/></is></c>', None),
        ("<c><f>A1</f></c>", None),
        ('<c s="1"/>', None),
    ],
)
def test_decodes_cell_values(xml, expected):
    assert decode_cells(f"<row>{xml}</row>") == ({0: {0: expected}} if expected else {})


def test_rows_and_cells_without_reference_use_next_index():
    value_xml = "<v>1</v>"
    grid = decode_cells(
        f'<row r="3"><c r="AB3">{value_xml}</c><c/><c>{value_xml}</c></row><row/><row><c>{value_xml}</c></row>'
    )
    assert {row: list(cols) for row, cols in grid.items()} == {2: [27, 29], 4: [0]}


def test_infers_missing_row_index_from_cell_reference():
    assert list(
        decode_cells('<row><c r="B7"><v>1</v></c></row><row><c><v>1</v></c></row>')
    ) == [6, 7]


def test_merges_out_of_order_and_duplicate_rows_by_reference():
    input_cells = [("A3", 3), ("A1", 1), ("B3", 4), ("A2", 2), ("A1", 5)]
    grid = decode_cells(
        "".join(
            f'<row r="{ref[1]}"><c r="{ref}"><v>{value}</v></c></row>'
            for ref, value in input_cells
        )
    )
    numbers = [
        (row, [num for _, _, num in cells.values()]) for row, cells in grid.items()
    ]
    assert numbers == [(0, [5]), (1, [2]), (2, [3, 4])]


@pytest.mark.parametrize(
    "bad",
    [
        "<c><v>1,5</v></c>",
        '<c t="s"><v>99</v></c>',
        '<c t="d"><v>soon</v></c>',
        '<c r="ZZZZ1"><v>1</v></c>',
    ],
)
def test_skips_invalid_cell_and_keeps_rest_of_row(bad):
    assert decode_cells(f'<row>{bad}<c r="B1"><v>2</v></c></row>') == {
        0: {1: ("number", None, 2)}
    }


def test_dates_fall_back_to_numbers_when_styles_are_corrupt():
    assert decode_cells('<row><c s="1"><v>2</v></c></row>', styles="<styleSheet>") == {
        0: {0: ("number", None, 2)}
    }


def test_large_sheet_is_validated_then_streamed_in_full():
    label = "dòng " * 100
    rows, _ = Workbook(xlsx(("S", [[label, n] for n in range(30_000)]))).sheet(0)
    assert list(rows) == [
        (n, [("text", label, None), ("number", None, n)]) for n in range(30_000)
    ]
    with pytest.raises(ParseError):
        Workbook(
            build_xlsx_from_xml(
                ("S", f"<row><c t='str'><v>{label}</v></c></row>" * 30_000 + "<row>")
            )
        ).sheet(0)


def test_detects_file_status_from_content(spark):
    valid_xlsx = xlsx(("a & b", []), ("NK", [[1]]))
    unreadable_files = {
        "cut": valid_xlsx[:-25],
        "page": b"<html>",
        "zip": build_zip({"a.xml": "<a/>"}),
    }
    inspected_df = workbooks.inspect_workbooks(
        files(
            spark,
            sound=valid_xlsx,
            none=b"",
            old=b"\xd0\xcf\x11\xe0..",
            **unreadable_files,
        )
    )
    assert pick(inspected_df, "status", "path", "sheet_names") == [
        ("empty", "none", None),
        ("legacy_xls", "old", None),
        ("ok", "sound", ["a & b", "NK"]),
        *(("unreadable", name, None) for name in unreadable_files),
    ]


def test_corrupt_sheet_does_not_affect_other_sheets(spark):
    valid_row = "<row><c><v>1</v></c></row>"
    out_of_range_row = '<row r="9999999"><c><v>1</v></c></row>'
    content = build_xlsx_from_xml(
        ("cut", valid_row + "<row>"),
        ("sound", valid_row),
        ("vast", valid_row + out_of_range_row),
    )
    decoded_df = workbooks.decode_workbooks(files(spark, a=content))
    assert pick(workbooks.get_sheet_rows(decoded_df), "sheet_name", "row_idx") == [
        ("sound", 0),
        ("vast", 0),
    ]
    failures = pick(workbooks.get_decode_failures(decoded_df), "sheet_name", "reason")
    assert failures == [("cut", "damaged_sheet"), ("vast", "lost_cells")]


def test_byte_corruption_at_any_offset_does_not_fail_job(spark):
    rng = Random(6)
    valid_xlsx = build_xlsx_from_xml(
        ("S", '<row><c t="s"><v>0</v></c></row>'), sharedStrings=SHARED_STRINGS_XML
    )
    corrupt_files = {
        str(offset): valid_xlsx[:offset] + rng.randbytes(2) + valid_xlsx[offset + 2 :]
        for offset in range(len(valid_xlsx))
    }
    decoded_df = workbooks.decode_workbooks(files(spark, **corrupt_files))
    assert pick(decoded_df.filter("sheet_idx IS NULL"), "path") == sorted(
        (path,) for path in corrupt_files
    )
    assert set(
        pick(workbooks.get_sheet_rows(decoded_df), F.col("cells")[0]["text"])
    ) == {(" Gạo ",)}


def test_decodes_only_candidate_sheets_for_period_layouts(spark):
    content = xlsx(*((name, [[1]]) for name in ("Bìa", "1.Nhập khẩu", "Giá NK")))
    schema = "report_year int, report_month int, content binary"
    reports_df = spark.createDataFrame([(2020, 2, content), (2020, 3, content)], schema)
    rows_df = workbooks.get_sheet_rows(
        workbooks.decode_workbooks(
            reports_df, name_keys=sheet_name_key_pattern(SILVER_LAYOUTS)
        )
    )
    assert pick(rows_df, "report_month", "sheet_idx") == [
        (2, 1),
        (3, 0),
        (3, 1),
        (3, 2),
    ]


def test_keeps_blank_rows_up_to_last_cell_even_if_it_exceeds_width(spark):
    content = xlsx(
        ("S", [[], [None, 5], [], [None, None, None, "ghi chú"], [None], []])
    )
    rows_df = workbooks.get_sheet_rows(
        workbooks.decode_workbooks(files(spark, a=content), width=2)
    )
    assert pick(rows_df, "row_idx", "cells.num") == [
        (0, []),
        (1, [None, 5]),
        (2, []),
        (3, [None, None]),
    ]


def test_text_filter_returns_only_matches_present_in_full_decode(spark):
    header_xml = '<row r="1"><c t="s"><v>-1</v></c><c t="str"><v>tháng 3_x002F_2025</v></c></row>'
    edge_case_xlsx = build_xlsx_from_xml(
        ("escaped", header_xml),
        ("shared", '<row><c t="s"><v>0</v></c></row>'),
        ("overwritten", header_xml + '<row r="1"><c r="B1"><v>7</v></c></row>'),
        ("cut", header_xml + "<row>"),
        sharedStrings=f'<sst xmlns="{SPREADSHEET_NS}"><si><r><t>4</t></r><r><t>/2025</t></r></si></sst>',
    )
    large_xlsx = xlsx(
        ("long", [["Gạo", 1]] * 500 + [["Ước", 2, "5/2025"], ["Than", 3]])
    )
    rows_df = workbooks.get_sheet_rows(
        workbooks.decode_workbooks(
            files(spark, a=edge_case_xlsx, b=large_xlsx), containing="/"
        )
    )
    assert pick(rows_df, "sheet_name", "row_idx", "cells.text") == [
        ("escaped", 0, [None, "tháng 3/2025"]),
        ("long", 500, [None, None, "5/2025"]),
        ("shared", 0, ["4/2025"]),
    ]


def test_file_tree_round_trips_files_of_any_name_and_depth(spark, tmp_path):
    names = [
        "2025/3/_a.xlsx",
        "2025/3/.b",
        "2025/3/Số liệu [mới] {1}*%20:?#.xlsx.gz",
        "2025/3/x/y/z/deep",
        "shallow",
    ]
    records = [
        (archive_id, f"{KEY_PREFIX}/{name}", name.encode() * (archive_id > 0))
        for archive_id in (-1, 7)
        for name in names
    ]
    root = str(tmp_path / "cây 100%")
    files_df = spark.createDataFrame(
        records, "archive_id bigint, path string, content binary"
    )
    for _ in range(2):
        file_tree.write_files(files_df, files_df, root)
    assert pick(
        file_tree.read_tree(spark, root), "archive_id", "path", "content"
    ) == sorted(records)


def test_file_tree_round_trips_invalid_paths_without_escaping_root(spark, tmp_path):
    names = [
        "../../../outside",
        "a//b",
        "ế" * 100,
        "a/" * 3000 + "z",
        "n\0l",
        "a/b",
        "a/b/c",
    ]
    records = [(1, f"{KEY_PREFIX}/{name}", name.encode()) for name in names] + [
        (2, f"{KEY_PREFIX}/a/b", b"x")
    ]
    files_df = spark.createDataFrame(
        records, "archive_id bigint, path string, content binary"
    )
    root = tmp_path / "tree"
    file_tree.write_files(files_df, files_df, str(root))
    assert pick(
        file_tree.read_tree(spark, str(root)), "archive_id", "path", "content"
    ) == sorted(records)
    assert (
        list(tmp_path.iterdir()) == [root] and (root / f"2/{KEY_PREFIX}/a/b").is_file()
    )
