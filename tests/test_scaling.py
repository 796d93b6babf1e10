"""Tests for the query plan properties that let jobs scale to large, skewed inputs."""

import re
from collections import Counter
from decimal import Decimal
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from sheetmill.layouts.datasets import GDP, SILVER_LAYOUTS
from sheetmill.operators import editions, extraction, gdp, relational
from sheetmill.plans.crawl import discovery, pages
from sheetmill.plans.series import quarterly, trade
from sheetmill.plans.sheets import checks, explore, tables
from sheetmill.sinks.table import publish
from sheetmill.sources.inputs import read_sheets
from tests.support.builders import at, build_input_df, sheet_rows
from tests.support.spark import get_executed_plan, pick, settings

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
TINY_PARTITIONS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def skewed(spark):
    """A DataFrame in which one hot key accounts for about a third of the rows."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 40)
    return spark.range(0, 90_000, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(spark, skewed):
    with settings(spark, NO_BROADCAST_CONF | TINY_PARTITIONS_CONF):
        assert "skew=true" in get_executed_plan(
            relational.join_skewed(skewed, skewed.groupBy("key").count(), ["key"])
        )


def test_skewed_partition_is_written_by_multiple_tasks(spark, skewed, tmp_path):
    with settings(spark, TINY_PARTITIONS_CONF):
        assert publish(skewed, str(tmp_path / "table"), ["key"]).count() == 90_000
    assert len(list(tmp_path.glob("table/key=0/*.parquet"))) > 1


def test_prefix_sums_are_exact_across_blocks(spark):
    rng = Random(3)
    rows = sorted(
        (group, n, rng.randrange(5))
        for group in "ab"
        for n in rng.sample(range(400), 150)
    )
    expected, running_totals = [], Counter()
    for group, position, amount in rows:
        expected.append((group, position, running_totals[group]))
        running_totals[group] += amount
    df = spark.createDataFrame(rows, "group string, position int, amount int")
    totals_df = relational.with_prefix_sums(
        df, "group", "position", block_size=7, before=F.col("amount")
    )
    assert pick(totals_df, "group", "position", "before") == expected


def test_figure_history_for_hot_key_is_merged_across_blocks(spark):
    rng = Random(4)
    values = [
        value
        for _ in range(25)
        for value in [rng.choice([None, 1, 2])] * rng.choice([1, 1, 3, 40])
    ]
    rows = [
        (
            n,
            1,
            2020,
            3,
            at(n // 30),
            0,
            "reported",
            2020,
            1,
            "current",
            sector,
            value and Decimal(value),
            None,
        )
        for n, value in enumerate(values)
        for sector in ["Dịch vụ"] + ["Khai mỏ"] * (n % 50 == 0)
    ]
    expected = []
    for key, step in (("dichvu", 1), ("khaimo", 50)):
        start_ids = [
            next(run)
            for _, run in groupby(range(0, len(values), step), values.__getitem__)
        ]
        ends = [*(at(n // 30) for n in start_ids[1:]), None]
        expected += [
            (key, v, values[n], n, at(n // 30), end)
            for v, (n, end) in enumerate(zip(start_ids, ends), 1)
        ]
    with settings(spark, MANY_PARTITIONS_CONF):
        history_df = gdp.build_figure_history(build_input_df(spark, "gdp_facts", rows))
    assert (
        pick(
            history_df,
            "sector_key",
            "version",
            "value",
            "workbook_id",
            "valid_from",
            "valid_to",
        )
        == expected
    )


def test_report_editions_for_hot_key_are_linked_across_blocks(spark):
    rows = [
        row
        for n in range(200)
        for row in sheet_rows((2020, 1), ("a", [[]]), workbook=n, archive=n // 150)
    ]
    with settings(spark, MANY_PARTITIONS_CONF):
        pairs = sorted(
            editions.find_reissues(build_input_df(spark, "sheet_rows", rows)).collect()
        )
    assert pairs == [(n, n - 1) for n in range(200) if n % 150]


@pytest.mark.parametrize(("limit", "broadcast"), [(10, True), (9, False)])
def test_ids_are_broadcast_only_within_limit(spark, limit, broadcast):
    with settings(spark, NO_BROADCAST_CONF):
        filtered_df = relational.filter_by_ids(
            spark.range(100), spark.range(10), max_broadcast=limit
        )
        assert ("Broadcast" in get_executed_plan(filtered_df)) == broadcast
        assert filtered_df.count() == 10


def test_scan_is_repartitioned_only_when_it_has_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_executed_plan(
        relational.ensure_parallelism(spark.range(99, numPartitions=parallelism))
    )
    assert (
        relational.ensure_parallelism(
            spark.range(99, numPartitions=1)
        ).rdd.getNumPartitions()
        == parallelism
    )


def test_extraction_pushes_down_period_filter_and_shuffles_rows_once(spark, sample_dir):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(tables.trade_one_month(spark, sample_dir))
    assert re.search(r"PushedFilters: \[[^]]*GreaterThan\(report_year,2018\)", plan)
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\(workbook_id#\w+, (\w+)#\w+, (\w+)#", plan
    )
    assert shuffle_keys == [("sheet_idx", "block")] * 2


def test_extraction_codegen_stays_below_jit_method_size_limit(
    spark, sample_dir, capsys
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        extraction.extract(read_sheets(spark, sample_dir), SILVER_LAYOUTS).explain(
            "codegen"
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_extraction_first_pass_uses_hash_aggregation_per_sheet(spark, sample_dir):
    first_pass_df = extraction.Extraction(
        read_sheets(spark, sample_dir), GDP.layouts, stage=lambda df: df
    ).tables
    with settings(spark, NO_BROADCAST_CONF):
        aggregate_types = re.findall(
            r"(\w+)Aggregate\(keys?=\[[^]]*sheet_name", get_executed_plan(first_pass_df)
        )
    assert set(aggregate_types) == {"Hash"}


def test_download_selection_does_not_shuffle_content(spark, sample_dir):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(discovery.Crawl(spark, sample_dir).chosen_downloads())
    assert all(
        re.search("Filter|FileScan", line)
        for line in plan.splitlines()
        if "content" in line
    )


@pytest.mark.parametrize("job", [discovery.discover_reports, pages.next_release_dates])
def test_pages_are_filtered_before_parsing(spark, sample_dir, job):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(job(spark, sample_dir))
    downstream, upstream = re.split("BroadcastHashJoin .*slot#.*LeftSemi", plan)
    assert (
        re.search("regexp.*html#", downstream)
        and "regexp" not in upstream
        and "html#" in upstream
    )


def test_superseded_trade_figures_are_dropped_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(trade.trade_current(spark, sample_dir))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_sheet_selection_by_name_prunes_cells_column(spark, sample_dir):
    with settings(spark, NO_BROADCAST_CONF):
        assert "cells" not in get_executed_plan(
            explore.sheet_by_name(spark, sample_dir)
        )


@pytest.mark.parametrize(
    "job",
    [
        pages.listing_titles,
        pages.page_anchors,
        discovery.discover_reports,
        checks.edition_diff,
        explore.keyword_search,
        trade.trade_growth,
        trade.top_products,
        trade.trade_forecast,
        quarterly.quarterly_panel,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_avoids_python_udfs_cross_joins_and_single_task_bottlenecks(
    spark, sample_dir, job
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(job(spark, sample_dir))
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )
    assert not re.search(r"Window \[.*\], \[archive_id#\w+\]", plan)
