"""Silver table definitions: their source layouts and their column mappings to the generic fact schema."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheetmill.layouts import catalog
from sheetmill.layouts.spec import Layout
from sheetmill.schemas import FIGURE_TYPE

FACT_COLUMNS = tuple(
    "dataset series layout row_pos vintage year quarter month label quantity value unit".split()
)


@dataclass(frozen=True)
class Dataset:
    """A silver table definition. Without a ``series_name``, it has a single series named after the table."""

    name: str
    layouts: tuple[Layout, ...]
    columns: str
    label_name: str
    series_name: str | None = None

    def from_facts(self, facts_df: DataFrame, lineage_cols: Sequence[str]) -> DataFrame:
        """Filter generic facts to this table and project them to its schema, preceded by ``lineage_cols``."""
        filtered_df = facts_df.filter(
            F.col("item").isin(sorted({layout.item for layout in self.layouts}))
        )
        renamed_df = filtered_df.withColumnsRenamed(
            {"label": self.label_name, "series": self.series_name or "series"}
        )
        return renamed_df.select(*lineage_cols, *StructType.fromDDL(self.columns).names)

    def to_facts(self, silver_df: DataFrame) -> DataFrame:
        """Add the generic fact columns so that multiple silver tables can be unioned."""
        series = F.col(self.series_name) if self.series_name else F.lit(self.name)
        return silver_df.withColumns(
            {
                "dataset": F.lit(self.name),
                "series": series,
                "label": F.col(self.label_name),
            }
        )


GDP = Dataset(
    name="gdp",
    layouts=catalog.GDP_SINGLE_SHEET + catalog.GDP_TWO_SHEET + catalog.GDP_ANNUAL,
    columns="layout string, price_basis string, row_pos int, vintage string, year int, quarter int, "
    f"sector string, value {FIGURE_TYPE}, unit string",
    label_name="sector",
    series_name="price_basis",
)

TRADE = Dataset(
    name="trade",
    layouts=catalog.TRADE_ONE_MONTH + catalog.TRADE_TWO_MONTH,
    columns="layout string, flow string, row_pos int, vintage string, year int, month int, "
    f"product string, quantity {FIGURE_TYPE}, value {FIGURE_TYPE}",
    label_name="product",
    series_name="flow",
)

INVESTMENT = Dataset(
    name="investment",
    layouts=catalog.INVESTMENT_BY_TITLE,
    columns="layout string, row_pos int, vintage string, year int, quarter int, "
    f"investment_type string, value {FIGURE_TYPE}",
    label_name="investment_type",
)

SILVER_DATASETS = (GDP, TRADE, INVESTMENT)
SILVER_LAYOUTS = tuple(
    layout for dataset in SILVER_DATASETS for layout in dataset.layouts
)
