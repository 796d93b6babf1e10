"""Input table schemas and column groups shared across the library."""

FIGURE_TYPE = "decimal(28,6)"
TOTAL_TYPE = "decimal(38,6)"
CELLS_TYPE = "array<struct<kind:string,text:string,num:double>>"

REPORT_PERIOD = ("report_year", "report_month")
FILE_KEY = ("archive_id", "path")
URL_KEY = ("archive_id", "url")
WORKBOOK_COLUMNS = ("workbook_id", "archive_id", *REPORT_PERIOD)

# Sort key for the editions of a report, oldest first.
EDITION_ORDER = ("loaded_at", "workbook_id")
# Sort key for the reported values of a figure: a later report takes precedence over every edition of an earlier one.
PRECEDENCE_ORDER = (*REPORT_PERIOD, *EDITION_ORDER)

FILE_SCHEMA = "archive_id bigint, path string, report_year int, report_month int"

_FETCH_SCHEMA = "fetch_id bigint, archive_id bigint, url string, fetched_at timestamp_ntz, status int"
_WORKBOOK_SCHEMA = "workbook_id bigint, archive_id bigint, report_year int, report_month int, loaded_at timestamp_ntz"
_FACT_SCHEMA = f"{_WORKBOOK_SCHEMA}, row_pos int, vintage string, year int"

INPUT_SCHEMAS = {
    "report_archives": "archive_id bigint, base_url string, office string, area string",
    "listing_pages": f"{_FETCH_SCHEMA}, html string",
    "article_pages": f"{_FETCH_SCHEMA}, html string",
    "downloads": f"{_FETCH_SCHEMA}, content binary",
    "bronze_objects": "put_id bigint, archive_id bigint, path string, stored_at timestamp_ntz, content binary",
    "sheet_rows": f"{_WORKBOOK_SCHEMA}, sheet_idx int, sheet_name string, row_idx int, cells {CELLS_TYPE}",
    "sheet_topics": "workbook_id bigint, sheet_idx int, topic string",
    "sheet_layouts": (
        "layout string, first_period int, last_period int, title_keys array<string>, take_last boolean, "
        "start_marker string, footer_rows int, label_col int, measures array<struct<name:string,col:int>>"
    ),
    "trade_facts": f"{_FACT_SCHEMA}, month int, flow string, product string, quantity {FIGURE_TYPE}, value {FIGURE_TYPE}",
    "gdp_facts": f"{_FACT_SCHEMA}, quarter int, price_basis string, sector string, value {FIGURE_TYPE}, unit string",
    "investment_facts": f"{_FACT_SCHEMA}, quarter int, investment_type string, value {FIGURE_TYPE}",
}
