"""Built-in layouts for the monthly socio-economic report. All keywords are text keys of Vietnamese words."""

from sheetmill.functions.text import KeywordRule, contains_all
from sheetmill.layouts.spec import (
    QUARTER,
    YEAR,
    AfterMarkerAnchor,
    FirstTextAnchor,
    Layout,
    Periods,
    Measure,
    RelabelRule,
    SheetRule,
)

# Markers in column 0: "Tổng số" (total) and "Mặt hàng chủ yếu" (main commodities).
TOTAL_MARKER = KeywordRule(equals="tongso")
COMMODITIES_MARKER = contains_all("mathangchuyeu")

# Exclude trade sheets that contain quarterly ("quý") or price ("giá") data instead of monthly values.
TRADE_EXCLUDED_KEYWORDS = ("quy", "gia")

# Sheets matched by name: GDP, imports, exports, and the abbreviation for total realized investment.
SHEETS_BY_NAME = {
    "gdp": SheetRule("name", contains_all("gdp"), take_last=True),
    "import": SheetRule(
        "name_key",
        KeywordRule(any_of=("nk", "nhapkhau"), none_of=TRADE_EXCLUDED_KEYWORDS),
        take_last=True,
    ),
    "export": SheetRule(
        "name_key",
        KeywordRule(any_of=("xk", "xuatkhau"), none_of=TRADE_EXCLUDED_KEYWORDS),
        take_last=True,
    ),
    "investment": SheetRule("name_key", contains_all("ttxh"), take_last=False),
}

# Sheets matched by title: GDP at current and constant prices, and total realized investment.
SHEETS_BY_TITLE = {
    "gdp_current": SheetRule(
        "title", contains_all("tongsanphamtrongnuoctheogiahienhanh"), take_last=False
    ),
    "gdp_constant": SheetRule(
        "title", contains_all("tongsanphamtrongnuoctheogiasosanh"), take_last=False
    ),
    "investment": SheetRule(
        "title",
        contains_all("vondautu", "thuchientoanxahoi", "giahienhanh"),
        take_last=True,
    ),
}

ALL_PERIODS = Periods()
QUARTER_ENDS = Periods(months=(3, 6, 9, 12))
PRICE_BASES = ("current", "constant")
FLOWS = ("import", "export")


def _restated_and_current_measures(series: str) -> tuple[Measure, ...]:
    return Measure(series, value_col=2, vintage="restated"), Measure(
        series, value_col=3
    )


GDP_SINGLE_SHEET = (
    Layout(
        name="gdp_single_sheet",
        item="gdp",
        periods=(Periods(months=(3,)), Periods(last=201812, months=(6, 9))),
        sheet=SHEETS_BY_NAME["gdp"],
        start=FirstTextAnchor(1),
        readings=(Measure("current", value_col=2), Measure("constant", value_col=5)),
        span=QUARTER,
    ),
)

GDP_TWO_SHEET = tuple(
    Layout(
        name="gdp_two_sheet",
        item="gdp",
        periods=(Periods(first=201901, months=(6, 9, 12)),),
        sheet=SHEETS_BY_TITLE[f"gdp_{basis}"],
        start=FirstTextAnchor(1),
        readings=_restated_and_current_measures(basis),
        span=QUARTER,
        unit_col=7 if basis == "current" else None,
    )
    for basis in PRICE_BASES
)

GDP_ANNUAL = tuple(
    Layout(
        name="gdp_annual",
        item="gdp",
        periods=(Periods(last=201812, months=(12,)),),
        sheet=SHEETS_BY_TITLE[f"gdp_{basis}"],
        start=AfterMarkerAnchor(TOTAL_MARKER),
        readings=_restated_and_current_measures(basis),
        span=YEAR,
        fallback_label_col=0,
    )
    for basis in PRICE_BASES
)

# Import sheets list cars including parts, followed by "of which: whole", a label that is ambiguous on its own.
# Older sheets have that second row at a fixed position. All import sheets end with a footnote about it.
CAR_LABELS = (
    RelabelRule("Ô tô và linh kiện", key="oto"),
    RelabelRule("Ô tô nguyên chiếc", text="Trong đó: Nguyên chiếc(*)"),
)
OLD_CAR_LABELS = (RelabelRule("Ô tô-nguyên chiếc", row_pos=29),)

TRADE_ONE_MONTH = tuple(
    Layout(
        name="trade_one_month",
        item=flow,
        periods=(Periods(first=201809),),
        sheet=SHEETS_BY_NAME[flow],
        start=AfterMarkerAnchor(COMMODITIES_MARKER),
        readings=(Measure(flow, quantity_col=2, value_col=3),),
        footer_rows=1 if flow == "import" else 0,
        relabels=CAR_LABELS if flow == "import" else (),
    )
    for flow in FLOWS
)

TRADE_TWO_MONTH = tuple(
    Layout(
        name="trade_two_month",
        item=flow,
        periods=(Periods(last=201808),),
        sheet=SHEETS_BY_NAME[flow],
        start=AfterMarkerAnchor(COMMODITIES_MARKER),
        readings=(
            Measure(flow, quantity_col=2, value_col=3, vintage="restated"),
            Measure(flow, quantity_col=5, value_col=6),
        ),
        footer_rows=1 if flow == "import" else 0,
        relabels=OLD_CAR_LABELS if flow == "import" else (),
    )
    for flow in FLOWS
)

INVESTMENT_BY_TITLE = (
    Layout(
        name="investment_by_title",
        item="investment",
        periods=(QUARTER_ENDS,),
        sheet=SHEETS_BY_TITLE["investment"],
        start=FirstTextAnchor(1),
        readings=_restated_and_current_measures("investment"),
        span=QUARTER,
    ),
)

INVESTMENT_BY_SHEET_NAME = (
    Layout(
        name="investment_by_sheet_name",
        item="investment",
        periods=(QUARTER_ENDS,),
        sheet=SHEETS_BY_NAME["investment"],
        start=FirstTextAnchor(3),
        skip_heading=True,
        readings=_restated_and_current_measures("investment"),
        span=QUARTER,
    ),
)

# "Vốn đầu tư phân theo ngành": investment by economic sector.
INVESTMENT_BY_SECTOR = (
    Layout(
        name="investment_by_sector",
        item="investment_by_sector",
        periods=(ALL_PERIODS,),
        sheet=SheetRule("title", contains_all("vondautu", "theonganh"), take_last=True),
        start=FirstTextAnchor(1),
        readings=_restated_and_current_measures("investment_by_sector"),
        span=QUARTER,
        end_at_last_figure=True,
    ),
)

# "Tỷ lệ thất nghiệp": unemployment rates. The whole table moved one column to the right in 2019.
UNEMPLOYMENT = tuple(
    Layout(
        name=name,
        item="labour",
        periods=(periods,),
        sheet=SheetRule("title", contains_all("tylethatnghiep"), take_last=True),
        start=start,
        readings=tuple(
            Measure(area, label_col + offset)
            for offset, area in enumerate(("overall", "urban", "rural"), start=1)
        ),
        span=QUARTER,
        end_at_last_figure=True,
        label_col=label_col,
    )
    for name, periods, start, label_col in (
        (
            "unemployment_until_2018",
            Periods(last=201812),
            AfterMarkerAnchor(TOTAL_MARKER),
            0,
        ),
        ("unemployment", Periods(first=201901), FirstTextAnchor(1), 1),
    )
)

# "Năng suất cây trồng": crop yields. "Sản lượng vật nuôi và rừng": livestock and forestry output.
FARMING = (
    Layout(
        name="crops",
        item="crops",
        periods=(ALL_PERIODS,),
        sheet=SheetRule("title", contains_all("nangsuat", "caytrong"), take_last=True),
        start=FirstTextAnchor(1),
        readings=(
            Measure("area", value_col=2),
            Measure("yield", value_col=3),
            Measure("output", value_col=4),
        ),
        span=QUARTER,
        end_at_last_figure=True,
    ),
    Layout(
        name="herds_and_forest",
        item="herds_and_forest",
        periods=(ALL_PERIODS,),
        sheet=SheetRule("title", contains_all("sanluong", "vatnuoi"), take_last=True),
        start=FirstTextAnchor(1),
        readings=_restated_and_current_measures("output"),
        span=QUARTER,
        end_at_last_figure=True,
    ),
)
