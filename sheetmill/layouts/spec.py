"""The parts that a layout is made of. Each knows the expression that applies it to a sheet."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetmill.functions.text import KeywordRule, key_equals, text_key
from sheetmill.operators import grid

MONTH, QUARTER, YEAR = 1, 3, 12


@dataclass(frozen=True)
class Periods:
    """Report periods from ``first`` to ``last`` (yyyymm, inclusive), optionally in some months only."""

    first: int | None = None
    last: int | None = None
    months: tuple[int, ...] = ()

    @property
    def condition(self) -> str:
        """The test of a report's period as SQL, in plain comparisons that Parquet scans can prune by."""
        bound = "(report_year {0} {1} OR report_year = {1} AND report_month {0}= {2})"
        ends = {">": self.first, "<": self.last}
        tests = [
            bound.format(side, *divmod(period, 100))
            for side, period in ends.items()
            if period is not None
        ]
        if self.months:
            tests.append(f"report_month IN ({', '.join(map(str, self.months))})")
        return " AND ".join(tests) or "true"


def report_in_periods(periods: Iterable[Periods]) -> Column:
    """Whether a row's report period is in any of the given ones."""
    return F.expr(" OR ".join(dict.fromkeys(each.condition for each in periods)))


@dataclass(frozen=True)
class SheetRule:
    """Picks the first or last sheet of a workbook that meets ``keywords``.

    The keywords test the sheet's name in any case, the key of that name, or the key of each text in
    column 0 ('title').
    """

    tests: Literal["name", "name_key", "title"]
    keywords: KeywordRule
    take_last: bool

    def is_met(self) -> Column:
        """Whether a sheet meets the rule. For a title this is a probe of :func:`grid.outline`."""
        if self.tests == "title":
            return grid.first_row_matching(self.keywords).isNotNull()
        if self.tests == "name":
            return self.keywords.matches("sheet_name", ignore_case=True)
        return self.keywords.matches(text_key("sheet_name"))

    def pick(self, candidate: Column | str) -> Column:
        """Aggregate a workbook's candidates, structs that start with ``sheet_idx``, to the chosen one."""
        return F.max(candidate) if self.take_last else F.min(candidate)


@dataclass(frozen=True)
class FirstTextAnchor:
    """The table starts at the first row with text in ``col``."""

    col: int

    def first_row(self) -> Column:
        """Probe for the row at which the table starts."""
        return grid.first_text_row(self.col)


@dataclass(frozen=True)
class AfterMarkerAnchor:
    """The table starts below the first row whose text in column 0 meets ``marker``."""

    marker: KeywordRule

    def first_row(self) -> Column:
        """Probe for the row at which the table starts."""
        return grid.first_row_matching(self.marker) + 1


@dataclass(frozen=True)
class RelabelRule:
    """Gives ``label`` to the rows that have a label key, contain a text, or stand at a position."""

    label: str
    key: str | None = None
    text: str | None = None
    row_pos: int | None = None

    def applies_to(self, printed: Column) -> Column:
        """Whether a table row with this printed label is one to rename."""
        if self.key is not None:
            return key_equals(printed, self.key)
        if self.text is not None:
            return printed.contains(self.text)
        return F.col("row_pos") == self.row_pos


@dataclass(frozen=True)
class Measure:
    """One fact to read from every table row. A restated one describes the period before the report's."""

    series: str
    value_col: int
    quantity_col: int | None = None
    vintage: Literal["reported", "restated"] = "reported"


@dataclass(frozen=True)
class Layout:
    """One table on one sheet, as it is printed in some report periods.

    ``item`` names what a workbook is expected to give. Layouts that share both ``name`` and ``item``
    are parts of one whole: unless each finds its sheet, none is read.
    """

    name: str
    item: str
    periods: tuple[Periods, ...]
    sheet: SheetRule
    start: FirstTextAnchor | AfterMarkerAnchor
    readings: tuple[Measure, ...]
    # The length in months of the period that a figure describes.
    span: int = MONTH
    # Whether ``start`` only finds a heading, so that the table begins at the first label from there.
    skip_heading: bool = False
    footer_rows: int = 0
    # Whether the table ends at the last row that prints a value, however many notes follow.
    end_at_last_figure: bool = False
    label_col: int = 1
    # Where to take the label from when the same row has no text in ``label_col``.
    fallback_label_col: int | None = None
    relabels: tuple[RelabelRule, ...] = ()
    # The last text in this column of the sheet is the unit of its figures.
    unit_col: int | None = None

    @property
    def width(self) -> int:
        """How many leading columns of a sheet the layout looks at."""
        cols = [self.label_col, self.fallback_label_col, self.unit_col]
        cols += [
            col
            for reading in self.readings
            for col in (reading.value_col, reading.quantity_col)
        ]
        if isinstance(self.start, FirstTextAnchor):
            cols.append(self.start.col)
        return max(col for col in cols if col is not None) + 1

    def last_row(self) -> Column:
        """Probe for the row at which the table ends."""
        if self.end_at_last_figure:
            return grid.last_non_blank_row(
                [reading.value_col for reading in self.readings]
            )
        return grid.last_row_above_footer(self.footer_rows)

    def covers_report(self) -> Column:
        """Whether the layout is the one to use for a row's report period."""
        return report_in_periods(self.periods)


def layout_for_report(layouts: Iterable[Layout]) -> Column:
    """The name of the first layout that covers a row's report period; null if none does."""
    return F.coalesce(
        *(F.when(layout.covers_report(), layout.name) for layout in layouts)
    )


def sheet_name_key_pattern(layouts: Iterable[Layout]) -> Column:
    """A pattern for the name keys of all sheets that the layouts of a row's period could pick."""
    anything, nothing = "", "(?!)"
    patterns = (
        F.when(
            layout.covers_report(),
            (
                layout.sheet.keywords.pattern
                if layout.sheet.tests == "name_key"
                else anything
            ),
        )
        for layout in layouts
    )
    return F.concat_ws("|", *patterns, F.lit(nothing))


def required_sheet_width(layouts: Iterable[Layout]) -> int:
    """How many leading columns of a sheet the layouts look at."""
    return max(layout.width for layout in layouts)
