"""Tests for text keys, keyword rules, and number, period, URL and path parsing."""

import re
import unicodedata
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheetmill.functions import addresses, cells, periods, text
from tests.support.builders import KEY_PREFIX, REPORT_TITLE, cell
from tests.support.spark import evaluate_expression


def assert_expression_results(spark, expression, cases: dict, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def plain_key(value: str) -> str:
    return re.sub(
        "[^a-z]", "", unicodedata.normalize("NFD", value).lower().replace("đ", "d")
    )


def test_text_key_with_and_without_d_stroke_folding(spark):
    cases = {
        "Tổng sản phẩm (GDP)!": ("tongsanphamgdp", "tongsanphamgdp"),
        "14.XK tháng": ("xkthang", "xkthang"),
        "Vốn đầu tư": ("vondautu", "vonautu"),
        "VĐTTXH": ("vdttxh", "vttxh"),
        "Straße œuf \N{LATIN CAPITAL LETTER ETH}": ("straeuf", "straeuf"),
        "123": ("", ""),
        None: (None, None),
    }
    assert_expression_results(
        spark, F.struct(text.text_key("x"), text.text_key("x", fold_d=False)), cases
    )


def test_text_key_follows_unicode_decomposition_for_every_character(spark):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    assert evaluate_expression(spark, text.text_key("x"), [all_chars]) == [
        plain_key(all_chars)
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("oOtTôÔờđĐa 1.́ß😀", max_size=6), min_size=60, max_size=60))
def test_text_key_is_idempotent_and_consistent_with_helpers(spark, values):
    values += ["Ô TÔ", unicodedata.normalize("NFD", "Ô tô"), "Đ"]
    joined_word_keys = F.array_join(text.word_keys("x"), "")
    expression = F.struct(
        text.text_key(text.text_key("x")),
        joined_word_keys,
        text.has_key("x"),
        text.key_equals("x", "oto"),
    )
    assert evaluate_expression(spark, expression, values) == [
        (key, key, key != "", key == "oto") for key in map(plain_key, values)
    ]


@pytest.mark.parametrize(
    ("rule", "cases"),
    [
        (
            text.KeywordRule(equals="tongso"),
            {"tongso": True, "tongsovanganh": False, "tongso\n": False, None: None},
        ),
        (text.contains_all("von", "tu"), {"tuvon": True, "von": False}),
        (
            text.KeywordRule(any_of=("nk", "xk"), none_of=("gia",)),
            {"tonkho": True, "xkgia": False, "cpi": False},
        ),
        (text.contains_all("a.c", "("), {"a.c(": True, "abc(": False}),
        (text.contains_all(), {"": True, None: None}),
    ],
)
def test_keyword_rules(spark, rule, cases):
    assert_expression_results(spark, rule.matches("x"), cases)


def test_take_until_stops_at_first_marker(spark):
    arrays = [["a", "b 2024", "c"], ["2024"], ["a"], [], None]
    assert evaluate_expression(
        spark, text.take_until(F.col("x"), "2024"), arrays, "array<string>"
    ) == [["a"], [], ["a"], [], None]


def test_parse_cell_number_returns_exact_decimal_or_null(spark):
    valid_cases = {0.1: "0.1", -2.0000005: "-2.000001", " -007.50 ": "-7.5"}
    valid_cases |= {"0." + "3" * 60: "0.333333", "9" * 22: "9" * 22}
    invalid_values = [
        True,
        None,
        1e22,
        float("nan"),
        float("-inf"),
        "1" + "0" * 22,
        "1.234,5",
        "1e3",
        "12(*)",
        "-",
        "+1",
    ]
    invalid_values += [
        "1.",
        ".5",
        "1\n",
        "\t1",
        "١٢",
        {"kind": "date", "text": None, "num": 45000.0},
    ]
    values = map(cell, [*valid_cases, *invalid_values])
    parsed_values = evaluate_expression(
        spark,
        cells.parse_cell_number(F.col("x")),
        values,
        "struct<kind:string,text:string,num:double>",
    )
    assert parsed_values == [
        *map(Decimal, valid_cases.values()),
        *[None] * len(invalid_values),
    ]


def test_parses_localized_numbers(spark):
    valid_cases = {
        "1.234,5": "1234.5",
        " -0,25 ": "-0.25",
        "1.234.567": "1234567",
        "1.234(*)": "1.234",
        "7,5 (**) ": "7.5",
    }
    invalid_cases = dict.fromkeys(["-", "…", "1,2,3", "12.34,5", "(*)", None])
    assert_expression_results(
        spark,
        cells.parse_localized_number(F.col("x")),
        {raw: Decimal(valid_cases[raw]) for raw in valid_cases} | invalid_cases,
    )


def test_parses_period_from_title(spark):
    cases = {
        "tháng Một năm 2026": (2026, 1),
        "QUÝ I NĂM 2026": (2026, 3),
        "tháng Năm và 5 tháng đầu năm 2025": (2025, 5),
        "quý III và 9 tháng năm 2025": (2025, 9),
        "tháng Mười Một và 11 tháng năm 2025": (2025, 11),
        "quý IV và năm 2025": (2025, 12),
        "năm 2025": (2025, None),
        "tháng 2 và 2 tháng đầu năm (ước tính)": (None, 5),
        unicodedata.normalize("NFD", "tháng sáu") + " năm 2025": (2025, None),
        "tháng 7 năm 2025\n": (None, 7),
    }
    period = F.struct(periods.title_year("x"), periods.title_month("x"))
    titles = {f"{REPORT_TITLE} {title}": expected for title, expected in cases.items()}
    assert_expression_results(spark, period, titles | {"12": (None, None)})


def test_month_before_january_is_in_previous_year(spark):
    previous_month = periods.month_index("x.year", "x.month") - 1
    period = F.struct(
        periods.year_of(previous_month),
        periods.quarter_of(previous_month),
        periods.month_of(previous_month),
    )
    assert_expression_results(
        spark,
        period,
        {(2018, 1): (2017, 4, 12), (2018, 5): (2018, 2, 4)},
        "struct<year:int,month:int>",
    )


def test_parse_page_number_accepts_only_canonical_urls(spark):
    base_url = "https://a.example/(x)=2"
    cases = {"": 1, "?paged=2": 2, "?paged=999999999": 999999999}
    cases |= dict.fromkeys(
        [
            "/",
            *(
                f"?paged={number}"
                for number in ("1", "0", "02", "2&p=3", "1234567890", "2\n")
            ),
        ]
    )
    assert_expression_results(
        spark,
        addresses.parse_page_number(F.lit(base_url), F.concat(F.lit(base_url), "x")),
        cases,
    )


def test_detects_workbook_links(spark):
    cases = {"a.xls": True, "a.xlsx": True} | dict.fromkeys(
        ["a.XLSX", "a.xlsx?v=2", "a.xlsx ", "axlsx", ""], False
    )
    assert_expression_results(spark, addresses.is_workbook_link(F.col("x")), cases)


def test_parses_period_from_object_key(spark):
    cases = {
        "2025/3/a.xlsx": (2025, 3),
        "2025/04/sub/a": (2025, 4),
        "2025/12/": (2025, 12),
    }
    cases |= dict.fromkeys(
        ["2025/13/a", "2025/0/a", "2025/None/a", "25/3/a", "2025/3", "2025/003/a"],
        (None, None),
    )
    assert_expression_results(
        spark,
        F.struct(
            *addresses.parse_path_period(
                F.concat(F.lit(f"{KEY_PREFIX}/"), "x")
            ).values()
        ),
        cases,
    )
