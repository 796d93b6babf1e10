"""Tests for the bronze and silver jobs on a small site: stored output, crash recovery and idempotency."""

from datetime import date
from unittest import mock

import pytest

from sheetmill.operators import objects
from sheetmill.plans.crawl import discovery, pages
from sheetmill.plans.lake import bronze, silver
from sheetmill.sinks.bronze import BronzeStore
from sheetmill.sinks.silver import SilverStore
from sheetmill.sinks.table import Table
from tests.support.builders import (
    KEY_PREFIX,
    REPORT_TITLE,
    build_article_page,
    at,
    build_exports_workbook,
    build_listing_page,
    sheet_rows,
    write_inputs,
)
from tests.support.spark import pick, stopped_at

BASE_URL = "https://stats.example/"
JANUARY = f"{KEY_PREFIX}/2026/1/t1.xlsx"
DECEMBER = f"{KEY_PREFIX}/2025/12/t11.xlsx"


@pytest.fixture
def site(spark, tmp_path):
    """Crawl inputs with no December report, so counting months backwards assigns November's report to December."""
    listing_html = build_listing_page(
        (f"{REPORT_TITLE} tháng Một năm 2026", "/a"),
        ("Thông cáo báo chí", "/b"),
        (f"{REPORT_TITLE} tháng 11 năm 2025", "/c"),
        (f"{REPORT_TITLE} tháng 10 năm 2025", "/d"),
        (f"{REPORT_TITLE} quý IV và năm 2024", "/e-2024"),
    )
    return write_inputs(
        tmp_path / "in",
        report_archives=[(1, BASE_URL, None, None)],
        listing_pages=[
            (1, 1, BASE_URL, at(), 200, listing_html),
            (2, 1, BASE_URL, at(5), 503, ""),
        ],
        article_pages=[
            (
                1,
                1,
                "/a",
                at(),
                200,
                build_article_page("/draft.xlsx", "/t1.xlsx", "/t1.pdf", "/x.xlsx?v=2"),
            ),
            (2, 1, "/c", at(), 200, build_article_page("/t11.xlsx")),
            (3, 1, "/d", at(), 404, ""),
        ],
        downloads=[
            (1, 1, "/t1.xlsx", at(), 200, build_exports_workbook(Gạo=1)),
            (2, 1, "/t11.xlsx", at(), 200, b""),
        ],
        bronze_objects=[
            (1, 1, JANUARY, at(), b"old"),
            (2, 1, f"{KEY_PREFIX}/2026/1/other.xlsx", at(), b"other"),
        ],
    )


def test_restarted_crawl_does_not_duplicate_rows_or_rewrite_objects(
    spark, site, tmp_path
):
    with stopped_at(BronzeStore, "put", after=True):
        bronze.crawl_to_bronze(spark, site, bronze_dir=str(tmp_path))
    files_before = set(tmp_path.glob("objects/**/*.parquet"))
    bronze.crawl_to_bronze(spark, site, bronze_dir=str(tmp_path))
    assert set(tmp_path.glob("objects/**/*.parquet")) == files_before
    objects_df = spark.read.parquet(f"{tmp_path}/objects")
    assert pick(objects_df, "path", "report_month", "content") == [
        (DECEMBER, 12, b""),
        (JANUARY, 1, build_exports_workbook(Gạo=1)),
    ]
    assert pick(spark.read.parquet(f"{tmp_path}/crawl_rejects"), "url", "reason") == [
        ("/d", "no_article")
    ]


def test_report_month_can_come_from_title_instead_of_listing_position(spark, site):
    assert pick(discovery.discover_reports(spark, site), "seq", "report_month") == [
        (0, 1),
        (2, 12),
        (3, 11),
    ]
    assert pick(discovery.crawl_full_history(spark, site), "seq", "report_month") == [
        (0, 1),
        (2, 11),
        (3, 10),
        (4, 12),
    ]


def test_interrupted_upsert_preserves_other_objects_in_partition(spark, site, tmp_path):
    with stopped_at(Table, "_rewrite"):
        bronze.bronze_upsert(spark, site, bronze_dir=str(tmp_path))
    for _ in range(2):
        merged_df = bronze.bronze_upsert(spark, site, bronze_dir=str(tmp_path))
        assert pick(merged_df, "size") == [
            (0,),
            (len(b"other"),),
            (len(build_exports_workbook(Gạo=1)),),
        ]


def test_run_interrupted_after_bronze_resumes_at_silver(spark, site, tmp_path):
    with stopped_at(SilverStore, "rebuild"):
        silver.pages_to_silver(spark, site, lake_dir=str(tmp_path))
    with mock.patch.object(
        silver, "store_crawl", wraps=silver.store_crawl
    ) as store_crawl_spy:
        for expected_calls in (0, 1):
            facts_df = silver.pages_to_silver(spark, site, lake_dir=str(tmp_path))
            assert pick(facts_df, "path", "label", "value", "article_url") == [
                (JANUARY, "Gạo", 1, "/a")
            ]
            assert store_crawl_spy.call_count == expected_calls
    assert pick(spark.read.parquet(f"{tmp_path}/silver/rejects"), "reason") == [
        ("empty",),
        ("no_sheet",),
    ]
    assert (tmp_path / "silver/trade/report_year=2026/report_month=1").is_dir()


def test_extracts_trade_from_object_keys_that_are_invalid_file_paths(spark, tmp_path):
    names = ["a.xlsx", "%C3%A1" * 50, "..", "a.xlsx/b.xlsx"]
    write_log = [
        (n, 1, f"{KEY_PREFIX}/2025/1/{name}", at(), build_exports_workbook(Gạo=n))
        for n, name in enumerate(names)
    ]
    write_log.append(
        (9, 1, f"{KEY_PREFIX}//2025/1/a.xlsx", at(), build_exports_workbook(Gạo=9))
    )
    input_dir = write_inputs(tmp_path, bronze_objects=write_log)
    file_facts = pick(silver.trade_from_files(spark, input_dir), "path", "value")
    assert (
        file_facts == pick(silver.extract_all(spark, input_dir), "path", "value")
        and len(file_facts) == 4
    )


def test_missing_bronze_directory_raises_instead_of_truncating_silver(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        silver.extract_store(spark, str(tmp_path / "missing"), silver_dir=str(tmp_path))


def test_crash_between_fact_and_ledger_writes_does_not_lose_or_duplicate_facts(
    spark, tmp_path
):
    early, late = at(), at(500_000)
    writes = [
        ("same", early, 1),
        ("redone", early, 2),
        ("redone", late, 3),
        ("spoilt", early, 4),
        ("new", late, 5),
    ]
    write_log = [
        (n, 1, f"{KEY_PREFIX}/2025/1/{name}", timestamp, build_exports_workbook(Gạo=n))
        for name, timestamp, n in writes
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        bronze_objects=[*write_log, (6, 1, f"{KEY_PREFIX}/2025/1/spoilt", late, b"")],
    )

    with stopped_at(
        Table, "append", call=2, when=lambda table, _: table.path.endswith("ledger")
    ):
        silver.extract_incremental(spark, input_dir, silver_dir=str(tmp_path))
    files_df = silver.extract_incremental(spark, input_dir, silver_dir=str(tmp_path))
    expected = [(1, 1, False, 1), (3, 2, True, 1), (5, 2, False, 1), (6, 2, True, 0)]
    assert pick(files_df, "put_id", "run", "rewritten", "trade_rows") == expected
    assert pick(spark.read.parquet(f"{tmp_path}/trade"), "value") == [(1,), (3,), (5,)]

    with mock.patch.object(objects, "load_files") as load_files_mock:
        silver.extract_incremental(spark, input_dir, silver_dir=str(tmp_path))
    load_files_mock.assert_not_called()


def test_silver_sink_idempotently_replaces_only_loaded_reports(spark, tmp_path):
    existing_facts = [
        (
            workbook_id,
            archive_id,
            2025,
            month,
            at(),
            0,
            "reported",
            2025,
            month,
            "import",
            "Gạo",
            None,
            None,
        )
        for workbook_id, (archive_id, month) in enumerate([(1, 1), (1, 2), (2, 1)])
    ]
    sheets = sheet_rows(
        (2025, 1), ("XK", [["Mặt hàng chủ yếu"], [None, "Chè"]]), workbook=9
    )
    input_dir = write_inputs(
        tmp_path / "in",
        trade_facts=existing_facts,
        sheet_rows=sheets + sheet_rows((2025, 2), ("Bìa", [[]])),
    )
    with stopped_at(Table, "_rewrite"):
        silver.silver_sink(spark, input_dir, silver_dir=str(tmp_path))
    silver_df = silver.silver_sink(spark, input_dir, silver_dir=str(tmp_path))
    assert pick(silver_df, "workbook_id", "origin") == [
        (1, "kept"),
        (2, "kept"),
        (9, "loaded"),
    ]


def test_next_release_is_max_date_in_latest_fetch_of_first_page(spark, tmp_path):
    def build_page(*dates: str) -> str:
        notes = "".join(
            f'<p>Đăng ngày 01/01/2030<span class="next-release">Kỳ tới: {day}</span>'
            for day in dates
        )
        return f'<div class="archive-container">{notes}</div><span class="next-release">01/01/2031</span>'

    fetches = [
        (1, 1, BASE_URL, at(-9), 200, build_page("06/05/2025")),
        (2, 1, BASE_URL, at(), 200, build_page("06/02/2025", "6/3/2025", "31/02/2026")),
        (3, 2, BASE_URL, at(), 200, build_page("06/02/2025")),
        (4, 3, BASE_URL, at(), 200, build_page("chưa định")),
        (5, 4, f"{BASE_URL}?paged=2", at(), 200, build_page("06/04/2025")),
    ]
    input_dir = write_inputs(
        tmp_path,
        report_archives=[(n, BASE_URL, None, None) for n in (1, 2, 3, 4)],
        listing_pages=fetches,
    )
    assert pick(
        pages.next_release_dates(spark, input_dir),
        "archive_id",
        "next_release_date",
        "days_ahead",
        "status",
    ) == [
        (1, date(2025, 3, 6), 5, "scheduled"),
        (2, date(2025, 2, 6), -23, "overdue"),
        (3, None, None, "no_date"),
        (4, None, None, "no_page"),
    ]
