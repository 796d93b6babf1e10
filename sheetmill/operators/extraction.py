"""Extract tables from all workbooks at once, for any number of layouts.

Extraction takes two passes over the sheet rows. The first aggregates them to one small row per workbook
and layout holding the table's location. The second joins that back and reads the figures. Column
indexes are passed as data, so the query plan barely grows with the number of layouts.
"""

import json
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill import scratch
from sheetmill.functions.cells import (
    cell_at,
    number_at,
    parse_cell_number,
    text_at,
    text_of,
)
from sheetmill.functions.periods import month_index, month_of, quarter_of, year_of
from sheetmill.layouts.spec import (
    MONTH,
    QUARTER,
    Layout,
    SheetRule,
    report_in_periods,
    required_sheet_width,
)
from sheetmill.operators import grid
from sheetmill.operators.relational import (
    get_earliest_per_key,
    alias_columns,
    union_all,
)
from sheetmill.schemas import REPORT_PERIOD

# Layouts beyond this limit are applied in additional passes, keeping each plan small enough to compile.
LAYOUTS_PER_PASS = 24

# Reasons an expected table produced no facts, ordered by the step that failed.
REJECT_REASONS = {
    "no_sheet": "a sheet that it needs was not found",
    "no_start": "the row at which the table starts was not found",
    "no_rows": "the table has no labelled row",
}

_LAYOUT_FIELDS = (
    "array<struct<name:string, item:string, span:int, skip_heading:boolean, label_col:int, fallback_label_col:int, "
    "readings:array<struct<series:string, value_col:int, quantity_col:int, vintage:string>>>>"
)


@dataclass(frozen=True, eq=False)
class Extraction:
    """Applies a set of layouts to the sheet rows of many workbooks."""

    rows: DataFrame
    layouts: Sequence[Layout]
    # Columns that uniquely identify a workbook.
    key: Sequence[str] = ("workbook_id",)
    # Keys of the workbooks to read, or None to read all of them.
    only: DataFrame | None = None
    # Whether the input may contain duplicate sheet rows.
    rows_repeat: bool = True
    stage: Callable[[DataFrame], DataFrame] = scratch.stage

    @cached_property
    def tables(self) -> DataFrame:
        """One row per workbook and layout covering its period, whether or not the table was found.

        ``table`` is the layout's index in ``layouts``. ``sheet_idx`` is null if a required sheet is
        missing, and ``first_row`` is null if the start row is missing. Also includes ``last_row`` and ``unit``.
        """
        indexed_layouts = list(enumerate(self.layouts))
        candidate_bounds = {
            f"table_{i}": _candidate_table_bounds(layout)
            for i, layout in indexed_layouts
        }
        locations = (
            grid.summarize_sheets(
                self._covered_rows, self._could_be_picked(), **candidate_bounds
            )
            .groupBy(*self._workbook)
            .agg(
                *(
                    layout.sheet.pick(f"table_{i}").alias(f"table_{i}")
                    for i, layout in indexed_layouts
                )
            )
            .select(
                *self._workbook,
                F.inline(
                    F.array(
                        *(
                            self._expected_table(i, layout)
                            for i, layout in indexed_layouts
                        )
                    )
                ),
            )
            .filter(F.isnotnull("table"))
            .select(*self._workbook, "table", "place.*")
            .transform(self._with_units)
        )
        tables = self.stage(
            locations
            if self.only is None
            else locations.join(self.only, list(self.key), "left_semi")
        )
        if any(layout.skip_heading for layout in self.layouts):
            return self.stage(self._skip_headings(tables))
        return tables

    def labelled_rows(self) -> DataFrame:
        """Return table rows that have a ``label``, with their ``printed_label``. Duplicates are not removed."""
        return self._labelled_rows_of(self.tables)

    def facts(self) -> DataFrame:
        """Return one row per labelled table row and reading, whether or not its figures could be parsed.

        The output has the workbook columns followed by ``layout``, ``item``, the reference period (``year``,
        ``quarter``, ``month``), ``series``, ``vintage``, ``sheet_idx``, ``row_pos``, ``label``,
        ``quantity``, ``value`` and ``unit``.
        """
        fact_cols = [
            "series",
            "vintage",
            "sheet_idx",
            "row_pos",
            "label",
            "quantity",
            "value",
            "unit",
        ]
        # Keep the join keys so that deduplication does not need another shuffle.
        facts = (
            self._per_reading(self.labelled_rows())
            .withColumns(
                {
                    "quantity": number_at(F.col("quantity_col")),
                    "value": number_at(F.col("value_col")),
                }
            )
            .select(*self._workbook, "table", "block", *fact_cols)
        )
        return (facts.distinct() if self.rows_repeat else facts).select(
            *self._workbook, *self._description(), *fact_cols
        )

    def column_periods(self) -> DataFrame:
        """Return one row per reading of each matched sheet, with its column indexes and reference period."""
        readings = self._per_reading(self.tables.filter(F.isnotnull("sheet_idx")))
        reading_cols = ["series", "vintage", "quantity_col", "value_col"]
        return readings.select(
            *self.key, "sheet_idx", *self._description(), *reading_cols
        )

    def unreadable_figures(self) -> DataFrame:
        """Return one row per fact and ``measure`` whose non-blank cell failed to parse, with the cell's contents."""
        cell = cell_at(F.col("col_idx"))
        measures = F.create_map(
            F.lit("quantity"), "quantity_col", F.lit("value"), "value_col"
        )
        location_cols = [
            "series",
            "row_pos",
            "vintage",
            "measure",
            "sheet_idx",
            "row_idx",
            "col_idx",
        ]
        return (
            self._per_reading(self.labelled_rows())
            .select("*", F.explode(measures).alias("measure", "col_idx"))
            .filter(cell.isNotNull() & parse_cell_number(cell).isNull())
            .select(
                *self.key,
                *location_cols,
                *alias_columns(kind=cell["kind"], cell_text=text_of(cell)),
            )
            .distinct()
        )

    def missing_tables(self, facts: DataFrame | None = None) -> DataFrame:
        """Return one reject reason per workbook and expected ``item`` with a table that produced no facts.

        Pass ``facts`` if they are already materialized to avoid another scan of the sheet rows.
        """
        layout, step = self._layout, F.col("step")
        id_cols = alias_columns(
            layout=layout["name"], series=layout["readings"][0]["series"]
        )
        extracted = (
            self.labelled_rows().select(*self.key, *id_cols) if facts is None else facts
        )
        extracted = extracted.select(*self.key, "layout", "series").distinct()
        failed_step = (
            F.when(F.isnull("sheet_idx"), 0).when(F.isnull("first_row"), 1).otherwise(2)
        )
        expected = self.tables.select(
            *self._workbook,
            *id_cols,
            *alias_columns(item=layout["item"], step=failed_step),
        )
        failed = get_earliest_per_key(
            expected.join(extracted, extracted.columns, "left_anti"),
            [*self.key, "item"],
            ["step"],
        )
        reason = F.get(F.lit(list(REJECT_REASONS)), step)
        detail = F.concat_ws(
            ": ", "layout", F.get(F.lit(list(REJECT_REASONS.values())), step)
        )
        return failed.select(
            *self._workbook, "item", *alias_columns(reason=reason, detail=detail)
        )

    @cached_property
    def _workbook(self) -> list[str]:
        return grid.get_workbook_columns(self.rows)

    @cached_property
    def _covered_rows(self) -> DataFrame:
        return self.rows.filter(
            report_in_periods(
                periods for layout in self.layouts for periods in layout.periods
            )
        )

    @cached_property
    def _layout(self) -> Column:
        """The layout settings for a row, looked up by ``table`` in a single constant array."""
        return F.get(
            F.from_json(
                F.lit(json.dumps(list(map(asdict, self.layouts)))), _LAYOUT_FIELDS
            ),
            F.col("table"),
        )

    def _expected_table(self, layout_idx: int, layout: Layout) -> Column:
        """Return a layout's index and table location for workbooks in the periods it covers.

        The location is null unless every layout with the same name and item matched a sheet.
        """
        group_indexes = [
            i
            for i, other in enumerate(self.layouts)
            if (other.name, other.item) == (layout.name, layout.item)
        ]
        location = F.when(
            reduce(operator.and_, (F.isnotnull(f"table_{i}") for i in group_indexes)),
            F.col(f"table_{layout_idx}"),
        )
        return F.when(
            layout.covers_report(),
            F.struct(*alias_columns(table=F.lit(layout_idx), place=location)),
        )

    def _could_be_picked(self) -> Column | None:
        """Return a predicate for sheet names that match any layout, or None if a layout matches on titles."""
        rules = dict.fromkeys(layout.sheet for layout in self.layouts)
        if any(rule.tests == "title" for rule in rules):
            return None
        return reduce(operator.or_, (rule.is_met() for rule in rules))

    def _with_units(self, tables: DataFrame) -> DataFrame:
        """Add each table's ``unit``. String aggregation requires a sort, so rows without a unit are dropped first."""
        unit_dfs = [
            self._covered_rows.filter(
                layout.covers_report() & text_at(layout.unit_col).isNotNull()
            )
            .groupBy(*self.key, "sheet_idx")
            .agg(*alias_columns(table=F.lit(i), unit=grid.last_text(layout.unit_col)))
            for i, layout in enumerate(self.layouts)
            if layout.unit_col is not None
        ]
        if not unit_dfs:
            return tables.withColumn("unit", F.lit(None).cast("string"))
        return tables.join(
            union_all(unit_dfs), [*self.key, "sheet_idx", "table"], "left"
        )

    def _skip_headings(self, tables: DataFrame) -> DataFrame:
        """Advance ``first_row`` to the first labelled row for ``skip_heading`` layouts. Requires an extra pass."""
        skip_heading = self._layout["skip_heading"]
        table_key = [*self.key, "table"]
        first_labels = (
            self._labelled_rows_of(tables.filter(skip_heading))
            .groupBy(*table_key)
            .agg(F.min("row_idx").alias("found"))
        )
        return (
            tables.join(first_labels, table_key, "left")
            .withColumn(
                "first_row",
                F.when(skip_heading, F.col("found")).otherwise(F.col("first_row")),
            )
            .drop("found")
        )

    def _labelled_rows_of(self, tables: DataFrame) -> DataFrame:
        printed_label = F.col("printed_label")
        label_overrides = [
            F.when((F.col("table") == i) & rule.applies_to(printed_label), rule.label)
            for i, layout in enumerate(self.layouts)
            for rule in layout.relabels
        ]
        label_cols = {
            name: self._layout[name] for name in ("label_col", "fallback_label_col")
        }
        trimmed_rows = self._covered_rows.withColumn(
            "cells", F.slice("cells", 1, required_sheet_width(self.layouts))
        )
        # The explode blocks predicate pushdown. Without it, each filter on the label would inline the whole
        # expression into the join, making its generated code too large for the JVM to compile.
        return (
            grid.filter_rows_in_spans(
                trimmed_rows, tables.withColumns(label_cols), self.key
            )
            .withColumn(
                "printed_label",
                F.coalesce(*(text_at(F.col(name)) for name in label_cols)),
            )
            .withColumn(
                "label", F.explode(F.array(F.coalesce(*label_overrides, printed_label)))
            )
            .filter(F.isnotnull("label"))
        )

    def _per_reading(self, df: DataFrame) -> DataFrame:
        return df.select("*", F.inline(self._layout["readings"]))

    def _description(self) -> list[Column]:
        """Return the layout, item and reference period columns for a reading."""
        span = self._layout["span"]
        period = month_index(*REPORT_PERIOD) - F.when(
            F.col("vintage") == "restated", span
        ).otherwise(0)
        return alias_columns(
            layout=self._layout["name"],
            item=self._layout["item"],
            year=year_of(period),
            quarter=F.when(span == QUARTER, quarter_of(period)),
            month=F.when(span == MONTH, month_of(period)),
        )


def extract(rows: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Extract facts from all workbooks using the layouts; see :meth:`Extraction.facts` for the schema."""
    return Extraction(rows, layouts).facts()


def select_sheets(
    rows: DataFrame, rules: Mapping[str, SheetRule], **aggregates: Column
) -> DataFrame:
    """Return one row per workbook and matched rule, with the selected sheet and the number of matching sheets.

    ``title_row`` is the first row matching a title rule. ``aggregates`` are evaluated on the selected sheet.
    """

    def build_candidate(rule: SheetRule) -> Column:
        title_row = (
            grid.first_row_matching(rule.keywords)
            if rule.tests == "title"
            else F.lit(None).cast("int")
        )
        return F.when(
            rule.is_met(),
            F.struct(
                "sheet_idx",
                "sheet_name",
                *alias_columns(title_row=title_row, **aggregates),
            ),
        )

    def build_outcome(rule_idx: int, name: str) -> Column:
        return F.struct(
            *alias_columns(
                rule=F.lit(name),
                pick=rules[name].pick(f"rule_{rule_idx}"),
                matches=F.count(f"rule_{rule_idx}"),
            )
        )

    workbook_cols = grid.get_workbook_columns(rows)
    sheets = grid.summarize_sheets(
        rows,
        **{f"rule_{i}": build_candidate(rule) for i, rule in enumerate(rules.values())},
    )
    outcomes = sheets.groupBy(*workbook_cols).agg(
        F.array(*(build_outcome(*rule) for rule in enumerate(rules))).alias("outcomes")
    )
    matched = outcomes.select(*workbook_cols, F.inline("outcomes")).filter(
        F.col("matches") > 0
    )
    return matched.select(*workbook_cols, "rule", "pick.*", "matches")


def _candidate_table_bounds(layout: Layout) -> Column:
    """Build an aggregate for the layout's table bounds on a sheet; null if the sheet does not match."""
    bounds = alias_columns(
        first_row=layout.start.first_row(), last_row=layout.last_row()
    )
    return F.when(layout.sheet.is_met(), F.struct("sheet_idx", "sheet_name", *bounds))
