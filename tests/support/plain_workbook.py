"""DOM-based workbook reader used as a reference implementation for the streaming decoder."""

import io
import re
import zipfile
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from pandas.io.parsers.readers import STR_NA_VALUES


def read(content: bytes) -> tuple[str, list[tuple[str, dict | None]]]:
    """Return the file status and its sheets as (name, {(row, column): cell}); cells are None for a corrupt sheet."""
    if content == b"":
        return "empty", []
    if content[:4] == b"\xd0\xcf\x11\xe0":
        return "legacy_xls", []
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        sheets = _read_elements(archive, "xl/workbook.xml", "sheet")
    except (zipfile.BadZipFile, KeyError, ExpatError):
        return "unreadable", []
    relationships = _read_elements(
        archive, "xl/_rels/workbook.xml.rels", "Relationship"
    )
    members = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target").removeprefix("/xl/")
        for rel in relationships
    }
    return "ok", [
        (
            sheet.getAttribute("name"),
            _read_cells(archive, members[sheet.getAttribute("r:id")]),
        )
        for sheet in sheets
    ]


def cells_to_rows(cells: dict | None) -> list[list]:
    """Convert a sheet's cells to one list per row, up to the last non-empty row."""
    rows = [[] for _ in range(max((row + 1 for row, _ in cells or {}), default=0))]
    for (row, col), cell in sorted((cells or {}).items()):
        rows[row] += [None] * (col - len(rows[row])) + [cell]
    return rows


def _read_elements(archive, member, tag):
    return minidom.parseString(archive.read(member)).getElementsByTagName(tag)


def _get_text(element, tag):
    return "".join(
        node.data
        for descendant in element.getElementsByTagName(tag)
        for node in descendant.childNodes
    )


def _date_styles(archive):
    if "xl/styles.xml" not in archive.namelist():
        return set()
    date_format_ids = set(map(str, range(14, 23)))
    for custom_format in _read_elements(archive, "xl/styles.xml", "numFmt"):
        if re.search(
            "[dmyhs]", "".join(custom_format.getAttribute("formatCode").split('"')[::2])
        ):
            date_format_ids.add(custom_format.getAttribute("numFmtId"))
    styles = _read_elements(archive, "xl/styles.xml", "cellXfs")[0].childNodes
    return {
        str(i)
        for i, style in enumerate(styles)
        if style.getAttribute("numFmtId") in date_format_ids
    }


def _read_cells(archive, member):
    try:
        rows = _read_elements(archive, member, "row")
    except (KeyError, ExpatError):
        return None
    has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        [
            _get_text(item, "t")
            for item in _read_elements(archive, "xl/sharedStrings.xml", "si")
        ]
        if has_shared_strings
        else []
    )
    date_style_ids = _date_styles(archive)
    cells, row_number = {}, 0
    for row in rows:
        row_number = int(row.getAttribute("r") or row_number + 1)
        col_number = 0
        for cell in row.getElementsByTagName("c"):
            col_letters = re.sub("[0-9]", "", cell.getAttribute("r"))
            col_number = (
                sum((ord(c) - 64) * 26**i for i, c in enumerate(reversed(col_letters)))
                or col_number + 1
            )
            cell_type = cell.getAttribute("t")
            raw_value = _get_text(cell, "v")
            position = (row_number - 1, col_number - 1)
            if cell_type in ("s", "str", "inlineStr"):
                text = (
                    shared_strings[int(raw_value)]
                    if cell_type == "s"
                    else raw_value + _get_text(cell, "t")
                )
                if text not in STR_NA_VALUES:
                    cells[position] = {"kind": "text", "text": text, "num": None}
            elif raw_value and cell_type != "e":
                kind = (
                    "bool"
                    if cell_type == "b"
                    else (
                        "date" if cell.getAttribute("s") in date_style_ids else "number"
                    )
                )
                cells[position] = {"kind": kind, "text": None, "num": float(raw_value)}
    return cells
