"""Tests for crash-safe table writes, scratch storage and CSV export."""

import shutil
import unicodedata
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.types import StructType

from sheetmill import scratch
from sheetmill.location import WorkFolder
from sheetmill.session import default_settings, run_concurrently
from sheetmill.sinks.csv_export import export_csv
from sheetmill.sinks.table import BUCKETS_SETTING, Table
from tests.support.spark import pick, settings, stopped_at

TABLE_SCHEMA = "key string, year int, value int"


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(records, TABLE_SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, rows, tmp_path):
    table = Table(
        spark, str(tmp_path / "table"), StructType.fromDDL(TABLE_SCHEMA), ["year"]
    )
    assert table.read().collect() == []
    table.replace(rows(("a", 1, 0), ("b", 1, 0), ("c", 2, 0), ("d", None, 0)), ["key"])
    return table


def content(table) -> list[tuple]:
    return pick(table.read(), "key", "value")


def list_parquet_files(table, partition_dir: str) -> set[Path]:
    return set(Path(table.path, partition_dir).glob("*.parquet"))


def get_journal_path(table) -> Path:
    return Path(table.path).parent / "_journals" / "table"


def test_replace_rewrites_only_partitions_with_replaced_rows(spark, table, rows):
    files_before = list_parquet_files(table, "year=2")
    table.replace(rows(("a", 1, 1), ("d", None, 1), ("e", 2, 1)), ["key"])
    expected = [("a", 1), ("b", 0), ("c", 0), ("d", 1), ("e", 1)]
    assert (
        content(table)
        == pick(spark.read.parquet(table.path), "key", "value")
        == expected
    )
    assert files_before < list_parquet_files(table, "year=2")
    assert list(get_journal_path(table).iterdir()) == []


def test_key_lookup_prunes_partitions(table, rows):
    matched_df = table.matching(rows(("c", 2, 0), ("z", 9, 0)), ["key"])
    assert pick(matched_df, "key", "year") == [("c", 2)]
    assert {Path(file).parent.name for file in matched_df.inputFiles()} == {"year=2"}


def test_replace_with_no_rows_can_empty_partition(table, rows):
    table.replace(rows(), ["key"], keys=rows(("a", 1, 0), ("c", 2, 0), ("d", None, 0)))
    assert content(table) == [("b", 0)]


def test_crash_between_partition_delete_and_rename_loses_no_data(spark, table, rows):
    with stopped_at(Table, "_rewrite"):
        table.replace(rows(("a", 1, 1)), ["key"])
    shutil.rmtree(Path(table.path, "year=1"))
    assert content(table) == [("a", 1), ("b", 0), ("c", 0), ("d", 0)]

    table.replace(rows(("c", 2, 2)), ["key"])
    table.replace(rows(("b", 1, 3)), ["key"])
    expected = [("a", 1), ("b", 3), ("c", 2), ("d", 0)]
    assert (
        content(table)
        == pick(spark.read.parquet(table.path), "key", "value")
        == expected
    )
    assert list(get_journal_path(table).iterdir()) == []


def test_journal_entry_from_another_run_is_replayed_and_logged_but_not_deleted(
    table, rows, caplog
):
    with mock.patch.dict("sheetmill.sinks.table._own_entries"), stopped_at(
        Table, "_rewrite"
    ):
        table.replace(rows(("a", 1, 1)), ["key"])
    table.append(rows())
    (entry,) = get_journal_path(table).iterdir()
    assert (
        (entry / "DONE").exists()
        and entry.name in caplog.text
        and ("a", 1) in content(table)
    )


@pytest.mark.parametrize(
    ("method", "after"),
    [("matching", False), ("_write", True), ("append", False), ("append", True)],
)
def test_retrying_interrupted_replace_creates_no_duplicates(table, rows, method, after):
    updates_df = rows(("a", 1, 1), ("e", 3, 1))
    with stopped_at(Table, method, after=after):
        table.replace(updates_df, ["key"])
    table.replace(updates_df, ["key"])
    assert content(table) == [("a", 1), ("b", 0), ("c", 0), ("d", 0), ("e", 1)]


def test_partially_deleted_journal_entry_is_not_replayed(table, rows):
    with stopped_at(WorkFolder, "remove"):
        table.replace(rows(("a", 1, 1)), ["key"])
    (entry,) = get_journal_path(table).iterdir()
    (entry / "DONE").unlink()
    shutil.rmtree(entry / "rows/rest")
    table.replace(rows(("c", 2, 2)), ["key"])
    assert content(table) == [("a", 1), ("b", 0), ("c", 2), ("d", 0)]


def test_orphaned_task_files_are_not_committed_by_next_write(table, rows):
    shutil.copytree(
        Path(table.path, "year=2"),
        Path(table.path, "_temporary/0/task_2025_0001_m_000000/year=9"),
    )
    table.append(rows(("e", 3, 1)))
    assert content(table) == [("a", 0), ("b", 0), ("c", 0), ("d", 0), ("e", 1)]


def test_single_key_update_rewrites_one_bucket_after_bucket_setting_increases(
    spark, rows, tmp_path
):
    def open_bucketed_table() -> Table:
        return Table(
            spark,
            str(tmp_path / "table"),
            StructType.fromDDL(TABLE_SCHEMA),
            ["year"],
            ["key"],
        )

    with settings(spark, {BUCKETS_SETTING: "4"}):
        open_bucketed_table().create(rows(*((f"k{n}", 1, 0) for n in range(40))))
    files_before = set(tmp_path.rglob("*.parquet"))
    with settings(spark, {BUCKETS_SETTING: "7"}):
        open_bucketed_table().replace(rows(("k5", 1, 1)), ["key"])
    assert (
        len(files_before),
        len(files_before - set(tmp_path.rglob("*.parquet"))),
    ) == (4, 1)
    assert content(open_bucketed_table()) == sorted(
        (f"k{n}", int(n == 5)) for n in range(40)
    )


def test_table_without_success_marker_is_not_recreated(table, rows):
    Path(table.path, "_SUCCESS").unlink()
    table.create(rows(("z", 9, 9)))
    assert len(content(table)) == 4


@pytest.mark.parametrize("partition_by", [[], ["year"]])
def test_failed_or_interrupted_overwrite_leaves_table_consistent(
    spark, rows, tmp_path, partition_by
):
    table = Table(
        spark, str(tmp_path / "table"), StructType.fromDDL(TABLE_SCHEMA), partition_by
    )
    table.overwrite(rows(("old", 1, 0)))
    with pytest.raises(ArithmeticException):
        table.overwrite(
            rows(("new", 2, 0)).selectExpr("key", "year", "year % value AS value")
        )
    assert pick(spark.read.parquet(table.path), "key") == [("old",)]

    with stopped_at(Table, "_rewrite"):
        table.overwrite(rows(("new", 2, 0)))
    shutil.rmtree(table.path)
    assert content(table) == [("new", 0)]
    table.append(rows(("more", 3, 0)))
    assert pick(spark.read.parquet(table.path), "key") == [("more",), ("new",)]


def test_iterative_stager_deletes_previous_iteration_output(spark):
    stage = scratch.make_iterative_stager()
    files = [
        Path(stage(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        for _ in range(2)
    ]
    assert [file.exists() for file in files] == [False, True]


def test_staging_writes_to_checkpoint_directory_and_cleans_up_on_exit(spark):
    with scratch.staging() as stage:
        file = Path(stage(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.exists()


def test_scratch_root_requires_checkpoint_directory_on_cluster():
    spark_mock = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    spark_mock.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(spark_mock)


def test_default_settings_respect_session_config_and_are_unset_on_last_exit(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    configured_key = "spark.sql.shuffle.partitions"
    first_ctx, second_ctx = (
        default_settings(spark, {unset_key: "5", configured_key: "1"}) for _ in range(2)
    )
    first_ctx.__enter__()
    with second_ctx:
        first_ctx.__exit__(None, None, None)
        assert (spark.conf.get(unset_key), spark.conf.get(configured_key)) == ("5", "8")
    assert spark.conf.get(unset_key, None) is None


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_csv_export_round_trips_text_and_overwrites_previous_export(spark, tmp_path):
    texts = [
        " a, b ",
        '"c"',
        "d\ne",
        "f\r\ng",
        "h\r",
        "\\",
        '\\"',
        "#i",
        "null",
        "\tj\t",
    ]
    texts += [
        "\N{BYTE ORDER MARK}k",
        "l\0m",
        "Gạo",
        unicodedata.normalize("NFD", "Gạo"),
    ]
    values = [None, Decimal("0.000001"), Decimal("-" + "9" * 22 + ".999999")]
    rows = [(text, 2020 + n % 2, values[n % 3]) for n, text in enumerate(texts)]
    schema = "product string, year int, value decimal(28,6)"
    export_csv(
        spark.createDataFrame([("earlier", 1999, None)], schema),
        str(tmp_path / "export"),
        "year",
    )
    exported_df = export_csv(
        spark.createDataFrame(rows, schema), str(tmp_path / "export"), "year"
    )
    assert sorted(exported_df.collect()) == sorted(rows)
    assert (
        next(tmp_path.glob("export/year=2020/*.csv"))
        .read_bytes()
        .startswith(b"product,value\n")
    )
