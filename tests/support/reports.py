"""Builders for minimal sheets and facts that match the monthly report layouts."""

from decimal import Decimal

from tests.support.builders import Sheet, at

GDP_TITLES = (
    "Tổng sản phẩm trong nước theo giá hiện hành",
    "Tổng sản phẩm trong nước theo giá so sánh",
)


def exports(**values: float) -> Sheet:
    return "XK", [
        ["Mặt hàng chủ yếu"],
        *([None, product, None, value] for product, value in values.items()),
    ]


def investment(*rows: list, name: str = "Vốn") -> Sheet:
    return name, [["Vốn đầu tư thực hiện toàn xã hội theo giá hiện hành"], *rows]


def build_quarterly_gdp_sheet(current: float | None, constant: float | None) -> Sheet:
    return "GDP", [[None, "Dịch vụ", current, None, None, constant]]


def build_annual_gdp_sheets(*values: float) -> list[Sheet]:
    return [
        ("", [[title], ["Tổng số"], [None, "Dịch vụ", 0, value]])
        for title, value in zip(GDP_TITLES, values)
    ]


def build_export_fact(
    workbook_id: int,
    archive_id: int,
    month: int,
    row_pos: int,
    product: str,
    value: int | None,
) -> tuple:
    """Build a 2020 export fact row as originally reported in the same month's report."""
    source_fields = (workbook_id, archive_id, 2020, month, at())
    return (
        *source_fields,
        row_pos,
        "reported",
        2020,
        month,
        "export",
        product,
        None,
        value and Decimal(value),
    )
