"""Publish the current figures of all datasets as a star schema for dashboards."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.layouts.datasets import SILVER_DATASETS
from sheetmill.operators.relational import (
    get_earliest_per_key,
    filter_to_latest_workbook,
    union_all,
    with_text_key,
)
from sheetmill.schemas import PRECEDENCE_ORDER
from sheetmill.scratch import resolve_output_dir, staging
from sheetmill.session import run_concurrently
from sheetmill.sinks.table import Table, publish
from sheetmill.sources.inputs import read_input

INDICATOR_COLUMNS = ("dataset", "series", "label_key")
PERIOD_COLUMNS = ("year", "quarter", "month")
MEASURE_COLUMNS = ("workbook_id", "vintage", "quantity", "value", "unit")

# Maps each dimension table to its foreign key in the fact table.
DIMENSION_KEYS = {
    "dim_archive": "archive_id",
    "dim_indicator": "indicator_key",
    "dim_period": "period_key",
}


def gold_indicators(
    spark: SparkSession, data_dir: str, *, gold_dir: str | None = None
) -> DataFrame:
    """Write the current GDP, trade and investment figures as one fact table with three dimensions.

    Surrogate keys are hashes of the natural keys, so they are stable across runs. Referential integrity is
    checked before anything is written. Dimensions are upserted first and their keys are never deleted, so
    facts from an earlier run remain readable if this run fails at any point.
    """
    gold_dir = resolve_output_dir(spark, gold_dir, "gold")
    facts = union_all(
        dataset.to_facts(read_input(spark, data_dir, f"{dataset.name}_facts"))
        for dataset in SILVER_DATASETS
    )
    surrogate_keys = {
        "indicator_key": F.xxhash64(*INDICATOR_COLUMNS),
        "period_key": F.xxhash64(*PERIOD_COLUMNS),
    }
    with staging() as stage:
        figures = stage(get_current_indicators(facts).withColumns(surrogate_keys))
        dim_tables, merged_dims = {}, {}
        for name, dim_df in _build_dimensions(
            figures, read_input(spark, data_dir, "report_archives")
        ).items():
            dim_tables[name] = Table(spark, f"{gold_dir}/{name}", dim_df.schema)
            merged_dims[name] = stage(
                dim_df.unionByName(
                    dim_tables[name]
                    .read()
                    .join(dim_df, DIMENSION_KEYS[name], "left_anti")
                )
            )
            check_referential_integrity(
                figures, merged_dims[name], DIMENSION_KEYS[name]
            )
        run_concurrently(
            spark,
            *(
                partial(dim_tables[name].overwrite, merged_dims[name])
                for name in dim_tables
            ),
        )
        indicators = publish(
            figures.select(*DIMENSION_KEYS.values(), *MEASURE_COLUMNS),
            f"{gold_dir}/fact_indicators",
        )

    for name, table in dim_tables.items():
        indicators = indicators.join(table.read(), DIMENSION_KEYS[name])
    return indicators.select(
        "archive_id",
        "office",
        "area",
        *INDICATOR_COLUMNS,
        "label",
        *PERIOD_COLUMNS,
        *MEASURE_COLUMNS,
    )


def get_current_indicators(facts: DataFrame) -> DataFrame:
    """Return one figure per archive, indicator and period, from the highest-precedence workbook for its series and period.

    Period columns that do not apply to a dataset are set to 0. For duplicate labels, the first row in the sheet is kept.
    """
    filled_facts = facts.fillna(0, list(PERIOD_COLUMNS))
    latest_facts = filter_to_latest_workbook(
        filled_facts,
        ["archive_id", "dataset", "series", *PERIOD_COLUMNS],
        PRECEDENCE_ORDER,
    )
    order_by = ["row_pos", F.col("vintage") != "reported"]
    return get_earliest_per_key(
        with_text_key(latest_facts, "label"),
        ["archive_id", *INDICATOR_COLUMNS, *PERIOD_COLUMNS],
        order_by,
    )


def check_referential_integrity(
    facts: DataFrame, dimension: DataFrame, key: str
) -> None:
    """Raise an error unless every fact finds exactly one row in the dimension."""
    unique_keys = dimension.groupBy(key).count().filter(F.col("count") == 1)
    if (
        violation := facts.select(key)
        .distinct()
        .join(unique_keys, key, "left_anti")
        .first()
    ):
        raise ValueError(
            f"{key} {violation[key]} does not have exactly one row in its dimension"
        )


def _build_dimensions(figures: DataFrame, archives: DataFrame) -> dict[str, DataFrame]:
    """Build the dimensions. Indicators use their most frequent label; unlisted archives get a row with null attributes."""
    label_counts = figures.groupBy("indicator_key", *INDICATOR_COLUMNS, "label").count()
    top_labels = get_earliest_per_key(
        label_counts, ["indicator_key", *INDICATOR_COLUMNS], [-F.col("count"), "label"]
    )
    return {
        "dim_archive": figures.select("archive_id")
        .distinct()
        .join(archives.drop("base_url"), "archive_id", "full"),
        "dim_indicator": top_labels.drop("count"),
        "dim_period": figures.select("period_key", *PERIOD_COLUMNS).distinct(),
    }
