"""Group sheets by shape and propose a layout for each group.

A data row has a text cell to the left of its first numeric cell. A sheet's label and measure columns are
inferred from its data rows, and its title, start marker, headings and footer from the surrounding rows.
Sheets are grouped by shape (title, label column and measure columns), and the other attributes take the
group's mode. Each proposed rule is then evaluated against all workbooks to see which sheets it selects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.functions.cells import text_of
from sheetmill.functions.text import text_key
from sheetmill.layouts.catalog import TOTAL_MARKER
from sheetmill.operators.relational import get_latest_per_key, alias_columns
from sheetmill.scratch import stage

SHEET_KEY = ["workbook_id", "sheet_idx"]
SHAPE_KEY = ["title_key", "label_col", "measure_cols"]

# A column is a measure if it is numeric in at least this fraction of the data rows.
MIN_FILLED_SHARE = 0.1
# Shorter titles would produce too many false positives.
MIN_TITLE_LETTERS = 6
# Minimum precision of a usable rule: the fraction of selected sheets that have the rule's shape.
MIN_OWN_SHARE = 0.8
_ONE_YEAR = 100
# Normalized forms of "quý III" (Q3), "tháng" (month) and "năm" (year), used as period suffixes in titles.
_PERIOD_SUFFIX_PATTERN = r"(?<=.)(quy(i{1,3}|iv))?(thang)?(nam)?\z"


def propose_layouts(rows: DataFrame, min_sheets: int) -> DataFrame:
    """Propose one layout per shape shared by at least ``min_sheets`` sheets, in the layouts table format.

    ``own_picks`` and ``other_picks`` count the sheets a proposal's rule selects inside and outside its own group.
    ``status`` is 'untitled' if the title is missing or too short, 'outvoted' if the rule's precision is too low,
    and 'usable' otherwise. Only usable proposals have ``title_keys``, so the others are rejected if added to the
    layouts table unchanged. ``last_period`` is null for shapes seen within a year of the latest report.
    """

    def aggregate_mode(name: str) -> Column:
        return F.mode(name, deterministic=True).alias(name)

    def build_measure(col: Column, i: Column) -> Column:
        name = F.concat_ws(
            "_", F.coalesce(F.get("headings", i), F.lit("column")), col.cast("string")
        )
        return F.struct(*alias_columns(name=name, col=col))

    row_features = stage(_describe_rows(rows))
    shapes = stage(
        infer_sheet_shapes(row_features).withColumn("layout", _layout_name())
    )
    latest_period = row_features.agg(F.max("period")).first()[0] or 0
    last_period = F.when(F.max("period") <= latest_period - _ONE_YEAR, F.max("period"))
    proposals = stage(
        shapes.groupBy("layout", *SHAPE_KEY)
        .agg(
            *alias_columns(
                sheets=F.count("*"),
                first_period=F.min("period"),
                last_period=last_period,
            ),
            F.min(F.struct(*SHEET_KEY)).alias("example"),
            *map(
                aggregate_mode, ("start_marker", "start_row", "footer_rows", "headings")
            ),
        )
        .filter(F.col("sheets") >= min_sheets)
    )
    evaluated = proposals.join(
        _evaluate_sheet_rules(proposals, row_features, shapes), "layout", "left"
    ).fillna(0, ["own_picks", "other_picks"])
    true_positives = F.col("own_picks")
    status = (
        F.when(F.length("title_key") < MIN_TITLE_LETTERS, "untitled")
        .when(
            (true_positives == 0)
            | (
                true_positives < MIN_OWN_SHARE * (true_positives + F.col("other_picks"))
            ),
            "outvoted",
        )
        .otherwise("usable")
    )
    return evaluated.select(
        "layout",
        "first_period",
        "last_period",
        F.when(status == "usable", F.array("title_key")).alias("title_keys"),
        F.coalesce("take_last", F.lit(True)).alias("take_last"),
        F.nullif("start_marker", F.lit("")).alias("start_marker"),
        "footer_rows",
        "label_col",
        F.transform("measure_cols", build_measure).alias("measures"),
        status.alias("status"),
        "title_key",
        "start_row",
        "sheets",
        "own_picks",
        "other_picks",
        *alias_columns(
            example_workbook_id=F.col("example.workbook_id"),
            example_sheet_idx=F.col("example.sheet_idx"),
        ),
    )


def infer_sheet_shapes(row_features: DataFrame) -> DataFrame:
    """Return one row per sheet that has data rows, with its shape and other inferred layout attributes."""
    rows_with_blocks = row_features.join(
        stage(_find_data_blocks(row_features)), SHEET_KEY
    )
    return _find_titles_and_markers(rows_with_blocks).join(
        _find_measure_columns(rows_with_blocks), SHEET_KEY
    )


def _layout_name() -> Column:
    columns = F.concat_ws(
        "_",
        F.col("label_col").cast("string"),
        F.col("measure_cols").cast("array<string>"),
    )
    return F.concat_ws(
        "_",
        F.left("title_key", F.lit(40)),
        F.left(F.md5(F.concat("title_key", columns)), F.lit(8)),
    )


def _evaluate_sheet_rules(
    proposals: DataFrame, row_features: DataFrame, shapes: DataFrame
) -> DataFrame:
    """Return each layout's best ``take_last`` setting (last or first matching sheet) and its selection counts.

    Titles are matched against the distinct text keys in column 0 using an equi-join on the title prefix.
    """
    first_cell_key = F.col("lead")
    period = F.col("period")
    first_cells = row_features.select(
        *SHEET_KEY, "period", text_key(F.get("texts", 0)).alias("lead")
    ).distinct()
    first_cells = first_cells.filter(F.length(first_cell_key) >= MIN_TITLE_LETTERS)
    char_ngrams = F.regexp_extract_all(
        first_cell_key, F.lit(f"(?=(.{{{MIN_TITLE_LETTERS}}}))"), 1
    )
    ngram_index = (
        first_cells.select(first_cell_key)
        .distinct()
        .withColumn("start", F.explode(F.array_distinct(char_ngrams)))
    )
    rules = proposals.withColumn("start", F.left("title_key", F.lit(MIN_TITLE_LETTERS)))
    matches = ngram_index.join(rules, "start").filter(
        first_cell_key.contains(F.col("title_key"))
    )

    sheet_by_take_last = F.create_map(
        F.lit(False), F.min("sheet_idx"), F.lit(True), F.max("sheet_idx")
    )
    is_same_shape = F.equal_null("layout", "shape")
    selection_counts = (
        first_cells.join(
            matches.select(first_cell_key, "layout", "first_period", "last_period"),
            "lead",
        )
        .filter(
            period.between(F.col("first_period"), F.coalesce("last_period", period))
        )
        .groupBy("layout", "workbook_id")
        .agg(sheet_by_take_last.alias("choices"))
        .select(
            "layout",
            "workbook_id",
            F.explode("choices").alias("take_last", "sheet_idx"),
        )
        .join(
            shapes.select(*SHEET_KEY, F.col("layout").alias("shape")), SHEET_KEY, "left"
        )
        .groupBy("layout", "take_last")
        .agg(
            *alias_columns(
                own_picks=F.count_if(is_same_shape),
                other_picks=F.count_if(~is_same_shape),
            )
        )
    )
    return get_latest_per_key(selection_counts, ["layout"], ["own_picks", "take_last"])


def _describe_rows(rows: DataFrame) -> DataFrame:
    """Extract each row's text values, numeric column indices and label column index, then deduplicate."""

    def get_column_indices(kind: str) -> Column:
        return F.array_compact(
            F.transform("cells", lambda cell, col: F.when(cell["kind"] == kind, col))
        )

    row_label_col = F.array_max(
        F.filter(get_column_indices("text"), lambda col: col < F.get("number_cols", 0))
    )
    period = F.col("report_year") * 100 + F.col("report_month")
    feature_cols = alias_columns(
        period=period, own_label_col=row_label_col, texts=F.transform("cells", text_of)
    )
    with_number_cols = rows.withColumn("number_cols", get_column_indices("number"))
    return with_number_cols.select(
        *SHEET_KEY, "row_idx", "number_cols", *feature_cols
    ).distinct()


def _find_data_blocks(row_features: DataFrame) -> DataFrame:
    """Find the label column with the most data rows in each sheet, and the range those rows span."""
    blocks = (
        row_features.filter(F.isnotnull("own_label_col"))
        .groupBy(*SHEET_KEY, F.col("own_label_col").alias("label_col"))
        .agg(
            *alias_columns(
                data_rows=F.count("*"),
                top=F.min("row_idx"),
                middle=F.avg("row_idx"),
                bottom=F.max("row_idx"),
            )
        )
    )
    return get_latest_per_key(blocks, SHEET_KEY, ["data_rows", "label_col"])


def _find_titles_and_markers(rows_with_blocks: DataFrame) -> DataFrame:
    """Find each sheet's title (first text in column 0) and start marker (last one above the bulk of the data)."""
    row_idx = F.col("row_idx")
    first_cell_key = F.col("lead")
    is_data = F.col("own_label_col").eqNullSafe(F.col("label_col"))
    header_row = F.when(
        (first_cell_key != "")
        & (row_idx <= F.col("middle"))
        & (~is_data | TOTAL_MARKER.matches(first_cell_key)),
        row_idx,
    )
    has_marker = F.max(header_row) > F.min(header_row)
    footer_start = F.min(
        F.when(
            (row_idx > F.col("bottom"))
            & F.get("texts", F.col("label_col")).isNotNull(),
            row_idx,
        )
    )
    title = F.min_by(first_cell_key, F.when(row_idx < F.col("top"), header_row))
    agg_exprs = alias_columns(
        title_key=F.regexp_replace(
            F.coalesce(title, F.lit("")), _PERIOD_SUFFIX_PATTERN, ""
        ),
        start_marker=F.when(
            has_marker | (F.col("label_col") == 0), F.max_by(first_cell_key, header_row)
        ).otherwise(""),
        start_row=F.when(has_marker, F.max(header_row) + 1).otherwise(F.col("top")),
        footer_rows=F.coalesce(F.max(row_idx) - footer_start + 1, F.lit(0)),
    )
    keyed_rows = rows_with_blocks.withColumn("lead", text_key(F.get("texts", 0)))
    return keyed_rows.groupBy(*SHEET_KEY, "period", "label_col", "top").agg(*agg_exprs)


def _find_measure_columns(rows_with_blocks: DataFrame) -> DataFrame:
    """Find each sheet's columns that meet ``MIN_FILLED_SHARE``, and the text key of the nearest heading above each.

    The ``collect_list`` is bounded to one entry per column of a sheet.
    """
    is_data = F.col("own_label_col") == F.col("label_col")
    text_cols = F.array_compact(
        F.transform("texts", lambda text, col: F.when(text.isNotNull(), col))
    )
    candidate_cols = F.when(is_data, F.col("number_cols")).when(
        F.col("row_idx") < F.col("top"), text_cols
    )
    text = F.get("texts", F.col("col"))
    heading = text_key(F.max_by(text, F.when(text.isNotNull(), F.col("row_idx"))))
    return (
        rows_with_blocks.withColumn("col", F.explode(candidate_cols))
        .groupBy(*SHEET_KEY, "col", "data_rows")
        .agg(
            *alias_columns(
                numbers=F.count_if(is_data), heading=F.nullif(heading, F.lit(""))
            )
        )
        .filter(F.col("numbers") >= MIN_FILLED_SHARE * F.col("data_rows"))
        .groupBy(*SHEET_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("col", "heading"))).alias("found"))
        .select(
            *SHEET_KEY,
            *alias_columns(
                measure_cols=F.col("found.col"), headings=F.col("found.heading")
            ),
        )
    )
