"""Read sheet names and cell values from a single ``.xlsx`` file. Runs inside Spark tasks."""

import heapq
import io
import posixpath
import re
import string
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, time, timedelta
from functools import cached_property, partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple
from xml.etree.ElementTree import (
    Element,
    ParseError,
    TreeBuilder,
    XMLParser,
    fromstring,
)

Cell = tuple[str, str | None, float | None]
Row = tuple[int, list[Cell | None]]

# Strings treated as null, matching the defaults of common DataFrame libraries.
MISSING_MARKERS = {
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
}
# Maximum sheet dimensions allowed by the XLSX format.
MAX_ROWS, MAX_COLS = 1_048_576, 16_384

_BUILT_IN_DATE_FORMATS = frozenset(
    map(str, [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)])
)
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)
_DAY_ZERO = datetime(1899, 12, 30)
_CHUNK_BYTES = 1 << 18
_MAX_HELD_BYTES = 16 << 20
_ESCAPE = re.compile("_x([0-9A-Fa-f]{4})_")
_PLACE = attrgetter("row_idx")
_FIRST_COLUMNS = {
    letter: col_idx for col_idx, letter in enumerate(string.ascii_uppercase)
}


class _StoredRow(NamedTuple):
    row_idx: int
    cells: dict[int, Cell | None]
    lost: int
    is_late: bool


class Workbook:
    """An open XLSX workbook. ZIP and XML errors raised while opening or reading propagate to the caller."""

    def __init__(self, content: bytes):
        self._zip = zipfile.ZipFile(io.BytesIO(content))
        self._main = self._parts_linked_from("").get(
            "officeDocument", "xl/workbook.xml"
        )
        sheets = fromstring(self._zip.read(self._main)).find("{*}sheets")
        if sheets is None:
            raise ValueError(f"{self._main} has no list of sheets")
        self.sheet_names = [sheet.get("name", "") for sheet in sheets]
        self._sheet_ids = [
            next((v for k, v in sheet.items() if k.endswith("}id")), None)
            for sheet in sheets
        ]

    def sheet(
        self, sheet_idx: int, containing: str | None = None
    ) -> tuple[Iterator[Row], int]:
        """Return the non-empty rows in index order and the number of invalid cells dropped.

        Each row is its index and a list of (kind, text, num) cells. A cell is dropped if its value or
        address is invalid. Malformed XML raises eagerly in this call, so a sheet too large to cache in
        memory is read twice, and only its out-of-order rows are buffered.

        If ``containing`` is set, only text cells with that substring are returned, and non-matching rows
        are not checked for invalid cells.
        """
        member = self._parts[self._sheet_ids[sheet_idx]]
        read_rows = partial(self._stored_rows, member, containing)
        cached_rows = (
            list(read_rows())
            if self._zip.getinfo(member).file_size <= _MAX_HELD_BYTES
            else None
        )
        out_of_order_rows, invalid_count = [], 0
        for row in cached_rows or read_rows():
            invalid_count += row.lost
            if row.is_late:
                out_of_order_rows.append(row)
        in_order_rows = (row for row in cached_rows or read_rows() if not row.is_late)
        return (
            _merge_duplicate_rows(
                heapq.merge(
                    in_order_rows, sorted(out_of_order_rows, key=_PLACE), key=_PLACE
                )
            ),
            invalid_count,
        )

    def _stored_rows(self, member: str, containing: str | None) -> Iterator[_StoredRow]:
        row_idx = max_row_idx = -1
        matched_indices = set()
        for row in self._children(member, "*/{*}sheetData"):
            namespace = _get_namespace(row)
            row_idx = _parse_row_index(row, after=row_idx)
            col_idx = -1
            cells = {}
            invalid_count = 0
            if containing:
                # Keep later duplicates of a matched row, since they may overwrite the matching cell.
                if row_idx not in matched_indices and not self._may_contain(
                    row, namespace, containing
                ):
                    continue
                matched_indices.add(row_idx)
            for element in row.findall(f"{namespace}c"):
                try:
                    col_idx = (
                        _parse_column_index(address)
                        if (address := element.get("r"))
                        else col_idx + 1
                    )
                    cell = self._value(element, namespace) if len(element) else None
                except (ValueError, IndexError):
                    invalid_count += 1
                    continue
                if cell and 0 <= row_idx < MAX_ROWS and 0 <= col_idx < MAX_COLS:
                    cells[col_idx] = (
                        cell
                        if not containing or _cell_contains(cell, containing)
                        else None
                    )
                elif cell:
                    invalid_count += 1
            if cells or invalid_count:
                yield _StoredRow(
                    row_idx,
                    cells,
                    invalid_count,
                    is_late=row_idx < max_row_idx or not cells,
                )
                max_row_idx = max(max_row_idx, row_idx) if cells else max_row_idx

    def _may_contain(self, row: Element, namespace: str, part: str) -> bool:
        cells = row.findall(f"{namespace}c")
        try:
            return any(
                _cell_contains(self._value(cell, namespace), part)
                for cell in cells
                if cell.get("t", "n") != "n"
            )
        except (ValueError, IndexError):
            return True

    def _value(self, cell: Element, namespace: str) -> Cell | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(f"{namespace}v")
        if cell_type == "inlineStr":
            text = "".join(
                [
                    _concat_text_runs(inline, namespace)
                    for inline in cell.findall(f"{namespace}is")
                ]
            )
        elif not raw_value or cell_type == "e":
            return None
        elif cell_type == "n":
            return (
                "date" if cell.get("s", "0") in self._date_styles else "number",
                None,
                float(raw_value),
            )
        elif cell_type == "b":
            return ("bool", None, float(raw_value.strip() in ("1", "true")))
        elif cell_type == "d":
            return ("date", None, _iso_to_serial_date(raw_value))
        elif cell_type != "s":
            text = _unescape_text(raw_value)
        elif int(raw_value) >= 0:
            text = self._shared_strings[int(raw_value)]
        else:
            raise IndexError(f"there is no shared string {raw_value}")
        return None if text in MISSING_MARKERS else ("text", text, None)

    @cached_property
    def _parts(self) -> dict[str, str]:
        return self._parts_linked_from(self._main)

    @cached_property
    def _shared_strings(self) -> list[str]:
        items = self._children(
            self._parts.get("sharedStrings", "xl/sharedStrings.xml"), "*"
        )
        return [_concat_text_runs(item, _get_namespace(item)) for item in items]

    @cached_property
    def _date_styles(self) -> set[str]:
        """Indices of styles with a date format, or an empty set if the styles part is corrupt."""
        try:
            styles = self._optional_part(self._parts.get("styles", "xl/styles.xml"))
        except (ParseError, zipfile.BadZipFile, zlib.error):
            return set()
        format_codes = {
            item.get("numFmtId"): item.get("formatCode", "")
            for item in styles.iterfind("{*}numFmts/*")
        }
        format_ids = [item.get("numFmtId") for item in styles.iterfind("{*}cellXfs/*")]
        return {
            str(style_idx)
            for style_idx, format_id in enumerate(format_ids)
            if _is_date_format(format_id, format_codes.get(format_id))
        }

    def _parts_linked_from(self, part: str) -> dict[str, str]:
        """Map a part's relationship IDs and types to their target ZIP members."""
        folder, name = posixpath.split(part)
        members = {}
        for relationship in self._optional_part(
            posixpath.join(folder, "_rels", f"{name}.rels")
        ):
            member = posixpath.normpath(
                posixpath.join(folder, relationship.get("Target", ""))
            ).lstrip("/")
            members[relationship.get("Id", "")] = members[
                posixpath.basename(relationship.get("Type", ""))
            ] = member
        return members

    def _optional_part(self, member: str) -> Element:
        return (
            fromstring(self._zip.read(member))
            if member in self._zip.namelist()
            else Element("missing")
        )

    def _children(self, member: str, path: str) -> Iterator[Element]:
        """Stream the children of the element at ``path`` without loading the whole XML tree into memory."""
        builder = TreeBuilder()
        document = builder.start("document", {})
        parser = XMLParser(target=builder)
        with self._zip.open(member) as xml:
            while chunk := xml.read(_CHUNK_BYTES):
                for parent in document.findall(path):
                    yield from parent[:-1]
                    del parent[:-1]
                parser.feed(chunk)
        parser.close()
        yield from document.findall(f"{path}/*")


def _cell_contains(cell: Cell | None, part: str) -> bool:
    return cell is not None and part in (cell[1] or "")


def _get_namespace(element: Element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _parse_row_index(row: Element, after: int) -> int:
    """Return the zero-based index from the row's address or its first cell's, defaulting to ``after + 1``."""
    address = row.get("r") or (row[0].get("r") if len(row) else None)
    row_number = (address or "").lstrip(string.ascii_letters)
    return int(row_number) - 1 if row_number.isdecimal() else after + 1


def _parse_column_index(address: str) -> int:
    letters = address.rstrip(string.digits)
    col_number = 0
    if letters in _FIRST_COLUMNS:
        return _FIRST_COLUMNS[letters]
    for letter in letters.upper():
        col_number = col_number * 26 + string.ascii_uppercase.index(letter) + 1
    return col_number - 1


def _merge_duplicate_rows(sorted_rows: Iterable[_StoredRow]) -> Iterator[Row]:
    """Merge rows with the same index, keeping the last cell for each address."""
    for row_idx, group in groupby(sorted_rows, _PLACE):
        cells = {}
        for row in group:
            cells |= row.cells
        if any(cells.values()):
            yield row_idx, list(map(cells.get, range(max(cells) + 1)))


def _iso_to_serial_date(iso: str) -> float:
    """Convert an ISO 8601 date to days since the Excel epoch, or a time-only value to a fraction of a day."""
    timestamp = (
        datetime.combine(_DAY_ZERO, time.fromisoformat(iso))
        if ":" in iso[:4]
        else datetime.fromisoformat(iso)
    )
    return (timestamp.replace(tzinfo=None) - _DAY_ZERO) / timedelta(1)


def _concat_text_runs(item: Element, namespace: str) -> str:
    """Return the text of a plain or rich-text string, excluding phonetic runs."""
    return "".join(
        [
            _unescape_text(run.findtext(f"{namespace}t", ""))
            for run in (item, *item.findall(f"{namespace}r"))
        ]
    )


def _unescape_text(text: str) -> str:
    """Decode escape sequences such as _x000D_, which encode UTF-16 code units that XML cannot represent."""
    if "_x" not in text:
        return text
    code_units = _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )


def _is_date_format(format_id: str | None, format_code: str | None) -> bool:
    if format_code is None:
        return format_id in _BUILT_IN_DATE_FORMATS
    return any(
        letter in "dmyhs" for letter in _FORMAT_LITERALS.sub("", format_code).lower()
    )
