"""Tests for the streaming jobs with late data, duplicates and crashes between a batch's write and its commit."""

from decimal import Decimal

from sheetmill.plans.streams import jobs
from sheetmill.sinks.silver import SilverStore
from sheetmill.sinks.table import Table
from tests.support.builders import (
    KEY_PREFIX,
    REPORT_TITLE,
    build_article_page,
    at,
    build_exports_workbook,
    append_input_file,
    build_listing_page,
    write_inputs,
)
from tests.support.spark import pick, settings, stopped_at

YEARS = 2_000_000
A, B = f"{KEY_PREFIX}/2025/1/a.xlsx", "other/"


def test_bronze_store_counts_late_writes_once_and_keeps_latest_content(spark, tmp_path):
    input_dir = tmp_path / "in"
    out_dir = str(tmp_path / "out")
    append_input_file(
        input_dir, "bronze_objects", [(1, 1, A, at(), b"first"), (2, 1, B, at(), b"")]
    )
    append_input_file(input_dir, "bronze_objects", [(3, 1, A, at(), b"newest")])
    with stopped_at(
        Table,
        "replace",
        call=2,
        after=True,
        when=lambda table, *_: table.path.endswith("counts"),
    ):
        jobs.stream_bronze_store(spark, str(input_dir), out_dir=out_dir)
    append_input_file(input_dir, "bronze_objects", [(4, 1, A, at(-YEARS), b"late")])
    files_before = set(tmp_path.glob("out/objects/**/*.parquet"))
    assert pick(
        jobs.stream_bronze_store(spark, str(input_dir), out_dir=out_dir),
        "put_id",
        "writes",
    ) == [(2, 1), (3, 3)]
    assert pick(spark.read.parquet(f"{out_dir}/objects"), "content") == [
        (b"",),
        (b"newest",),
    ]
    assert set(tmp_path.glob("out/objects/**/*.parquet")) == files_before


def test_resumed_stream_ingests_new_rows_from_single_file(spark, tmp_path):
    write_log = [(n, 1, A, at(n), b"%d" % n) for n in range(6)]
    for row_count in (2, 6, 6):
        input_dir = write_inputs(tmp_path / "in", bronze_objects=write_log[:row_count])
        bronze_df = jobs.stream_bronze_store(
            spark, input_dir, out_dir=str(tmp_path / "out"), batches=1
        )
        assert pick(bronze_df, "put_id", "writes") == [(row_count - 1, row_count)]


def test_newer_file_without_facts_permanently_deletes_older_facts(spark, tmp_path):
    input_dir = tmp_path / "in"
    out_dir = str(tmp_path / "out")
    other_key = f"{KEY_PREFIX}/2025/2/b.xlsx"
    append_input_file(
        input_dir, "bronze_objects", [(1, 1, A, at(1), build_exports_workbook(Gạo=1))]
    )
    append_input_file(
        input_dir,
        "bronze_objects",
        [
            (2, 1, A, at(3), b"<html>"),
            (3, 1, other_key, at(), build_exports_workbook(Chè=2)),
        ],
    )
    with stopped_at(SilverStore, "_extract", call=2, after=True):
        jobs.stream_extract_all(spark, str(input_dir), out_dir=out_dir)
    append_input_file(
        input_dir, "bronze_objects", [(4, 1, A, at(2), build_exports_workbook(Gạo=3))]
    )
    assert pick(
        jobs.stream_extract_all(spark, str(input_dir), out_dir=out_dir),
        "label",
        "value",
    ) == [("Chè", 2)]
    assert pick(spark.read.parquet(f"{out_dir}/rejects"), "path", "reason") == [
        (A, "unreadable"),
        (other_key, "no_sheet"),
    ]


def test_higher_priority_workbook_replaces_all_products_regardless_of_arrival_order(
    spark, tmp_path
):
    def build_fact(workbook_id: int, month: int, row_pos: int, product: str) -> tuple:
        workbook_fields = (workbook_id, 1, 2025, month, at())
        return (
            *workbook_fields,
            row_pos,
            "reported",
            2025,
            month,
            "export",
            product,
            None,
            Decimal(row_pos),
        )

    input_dir = tmp_path / "in"
    out_dir = str(tmp_path / "out")
    append_input_file(
        input_dir,
        "trade_facts",
        [
            build_fact(1, 1, 0, "Gạo"),
            build_fact(1, 1, 1, "Chè"),
            build_fact(4, 2, 0, "123"),
        ],
    )
    append_input_file(
        input_dir,
        "trade_facts",
        [build_fact(2, 1, 7, "GẠO"), build_fact(2, 1, 8, "Điều")],
    )
    with stopped_at(Table, "_rewrite"):
        jobs.stream_trade_current(spark, str(input_dir), out_dir=out_dir)
    superseded_facts = [build_fact(1, 1, 2, "Tiêu"), build_fact(3, 2, 0, "Gạo")]
    append_input_file(
        input_dir,
        "trade_facts",
        [build_fact(2, 1, 5, "Gạo"), build_fact(2, 1, 8, "Điều"), *superseded_facts],
    )
    current_df = jobs.stream_trade_current(spark, str(input_dir), out_dir=out_dir)
    assert pick(current_df, "workbook_id", "value", "product") == [
        (2, 5, "Gạo"),
        (2, 8, "Điều"),
    ]


def test_new_reports_stream_counts_each_fetch_once(spark, tmp_path):
    title = f"{REPORT_TITLE} (sơ bộ)"
    input_dir = tmp_path / "in"
    out_dir = str(tmp_path / "out")
    page = build_listing_page((title, "/a"), (title, "/a"), ("Thông cáo", "/b"))
    append_input_file(
        input_dir,
        "listing_pages",
        [(1, 1, "/", at(), 200, page), (2, 1, "/", at(9), 500, page)],
    )
    with stopped_at(Table, "replace", after=True):
        jobs.stream_new_reports(spark, str(input_dir), out_dir=out_dir)
    append_input_file(
        input_dir,
        "listing_pages",
        [(1, 1, "/", at(), 200, page), (3, 1, "/?s=x", at(-YEARS), 200, page)],
    )
    assert jobs.stream_new_reports(
        spark, str(input_dir), out_dir=out_dir
    ).collect() == [(1, title, at(-YEARS), at(), 2)]


def test_fetch_health_hourly_windows_ignore_session_time_zone(spark, tmp_path):
    input_dir = tmp_path / "in"
    out_dir = str(tmp_path / "out")
    dst_gap_time = at(8 * 24 * 60 + 120)
    append_input_file(
        input_dir,
        "listing_pages",
        [(1, 1, "/", at(59), 200, ""), (2, 1, "/", dst_gap_time, None, "")],
    )
    append_input_file(input_dir, "article_pages", [(1, 1, "/", at(), 200, None)])
    append_input_file(input_dir, "downloads", [])
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        with stopped_at(Table, "replace", after=True):
            jobs.stream_fetch_health(spark, str(input_dir), out_dir=out_dir)
        append_input_file(
            input_dir,
            "listing_pages",
            [(1, 1, "/", at(59), 200, ""), (3, 1, "/", at(), 404, "")],
        )
        assert sorted(
            jobs.stream_fetch_health(spark, str(input_dir), out_dir=out_dir).collect()
        ) == [
            (1, "article", at(), 1, 0, 0, 1),
            (1, "listing", at(), 2, 1, 0, 1),
            (1, "listing", dst_gap_time, 1, 0, 1, 0),
        ]


def test_downloads_are_joined_to_articles_across_batches_and_restarts(spark, tmp_path):
    input_dir = tmp_path / "in"
    out_dir = tmp_path / "out"
    article = (1, 1, "/a", at(30), 200, build_article_page("/t.xlsx"))
    timestamps = map(at, [29.999, 30, 89.999, 90, 90.001])
    downloads = [
        (n, 1, "/t.xlsx", timestamp, 200, b"abc")
        for n, timestamp in enumerate(timestamps)
    ]
    append_input_file(
        input_dir,
        "article_pages",
        [(2, 1, "/a", at(YEARS), 200, build_article_page("/t.xlsx")), article],
    )
    append_input_file(input_dir, "downloads", downloads[:3])
    jobs.stream_attachment_downloads(spark, str(input_dir), out_dir=str(out_dir))
    for commit_file in (out_dir / "checkpoints/attachment_downloads/commits").iterdir():
        commit_file.unlink()
    append_input_file(input_dir, "article_pages", [article])
    append_input_file(input_dir, "downloads", downloads[2:])
    joined_df = jobs.stream_attachment_downloads(
        spark, str(input_dir), out_dir=str(out_dir)
    )
    expected = [(1, 1, 0), (1, 2, 3599), (1, 3, 3600)]
    assert (
        pick(joined_df, "article_fetch_id", "download_fetch_id", "delay_seconds")
        == expected
    )
