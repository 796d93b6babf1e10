"""DuckDB test oracle over a directory of input tables, with helpers to compare its results against Spark."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from sheetmill.plans import equivalent_sql
from sheetmill.schemas import CELLS_TYPE, INPUT_SCHEMAS
from tests.support import plain_html

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}
_SPARK_TYPES[
    str(duckdb.sqltype("STRUCT(kind VARCHAR, text VARCHAR, num DOUBLE)[]"))
] = CELLS_TYPE


class Oracle:
    """DuckDB views over the input tables and over the HTML pages parsed with the standard library."""

    def __init__(self, data_dir):
        self.db = duckdb.connect()
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            self.db.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        string_list = pa.list_(pa.string())
        pages_sql = "SELECT DISTINCT fetch_id, html FROM {} WHERE html IS NOT NULL"
        listings = [
            (fetch_id, *plain_html.listing(html))
            for fetch_id, html in self.rows(pages_sql.format("listing_pages"))
        ]
        articles = [
            (fetch_id, plain_html.anchors(html))
            for fetch_id, html in self.rows(pages_sql.format("article_pages"))
        ]
        self.define(
            "parsed_listings",
            listings,
            {"fetch_id": pa.int64(), "titles": string_list, "links": string_list},
        )
        self.define(
            "parsed_articles", articles, {"fetch_id": pa.int64(), "links": string_list}
        )

    def define(self, view_name: str, rows: list[tuple], columns) -> None:
        schema = pa.schema(columns)
        self.db.execute(f"DROP VIEW IF EXISTS {view_name}")
        self.db.register(
            view_name,
            pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            ),
        )

    def rows(self, sql: str) -> list[tuple]:
        return self.db.sql(sql).fetchall()

    def result(self, name: str):
        return self.db.sql(equivalent_sql.build_query(name))


def get_spark_dtypes(relation) -> list[tuple[str, str]]:
    """Return a DuckDB relation's column names and types in Spark's ``DataFrame.dtypes`` format."""
    spark_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    return list(zip(relation.columns, spark_types))


def assert_matches_relation(df, relation) -> None:
    """Assert that the DataFrame has the same schema and rows as the DuckDB relation."""
    assert df.dtypes == get_spark_dtypes(relation)
    assert_same_rows(df.collect(), relation.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _row_sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        (type(value).__name__, value)
        for value in floats_last
        if not isinstance(value, list)
    ]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, dict):
        wanted = tuple(wanted.values())
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_values_equal, got, wanted))
    return got == wanted
