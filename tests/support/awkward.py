"""Generate small, random synthetic input tables dominated by edge cases.

Values are drawn from short lists, so key collisions, timestamp ties, and missing or duplicate markers
are far more frequent than in any sample data.
"""

import unicodedata
from decimal import Decimal
from itertools import count, product
from random import Random

from tests.support.builders import (
    KEY_PREFIX,
    REPORT_TITLE,
    build_article_page,
    at,
    build_listing_page,
    sheet_rows,
    xlsx,
)

LABELS = [
    *(
        "Gạo",
        "GẠO",
        unicodedata.normalize("NFD", "Gạo"),
        "Ô tô",
        "Trong đó: Nguyên chiếc(*)",
        "Ô tô nguyên chiếc",
    ),
    *(
        "Gỗ tròn",
        "Đ",
        "Thép cuộn",
        "Thép cuộng",
        "Thép cộng",
        ' a,"b"\r\nc\\ ',
        "123",
        " ",
        "#x\r",
    ),
]
FIRST_COLUMN_VALUES = [
    *(
        "TỔNG SỐ",
        "Tổng số và các ngành",
        "Mặt hàng chủ yếu",
        "II. Một số mặt hàng chủ yếu:",
        "Dịch vụ",
        2018,
    ),
    *(
        "Tổng sản phẩm trong nước theo giá hiện hành",
        "Tổng sản phẩm trong nước theo giá so sánh",
    ),
    *(
        "Vốn đầu tư thực hiện toàn xã hội\ntheo giá hiện hành",
        "Vốn đầu tư phân theo ngành",
        "Tỷ lệ thất nghiệp",
    ),
    *("Năng suất cây trồng", "Sản lượng vật nuôi"),
]
MEASURES = [
    *(
        None,
        None,
        0,
        -3,
        12.5,
        1234.5678905,
        5e-7,
        1e22,
        float("nan"),
        float("inf"),
        True,
        " 7.25 ",
        "1.234,5",
        "-",
    ),
    *(
        "1e3",
        "quý I",
        "ƯỚC THÁNG 1/2026",
        "tháng 13/2026",
        {"kind": "date", "text": None, "num": 45000.0},
    ),
]
SHEET_NAMES = [
    "NK",
    "2.Xuất khẩu",
    "XK-NK",
    "Giá NK",
    "XK quý",
    "Tồn kho",
    "1.Gdp",
    "G.D.P",
    "VĐTTXH",
    "",
    "Sheet1",
]
PERIODS = [(2018, month) for month in (1, 3, 6, 8, 9, 12)] + [
    (2019, month) for month in (1, 3, 6, 12)
]
FIGURES = [
    None,
    *map(Decimal, ("0", "-4", "0.000001", "3", "3", "17.5", "29", "41", "5000")),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    tables = _generate_crawl_tables(rng) | _generate_workbook_tables(rng) | _facts(rng)
    for name in tables.keys() - {"report_archives", "bronze_objects", "sheet_layouts"}:
        tables[name] += tables[name][::4]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_sheets(rng: Random) -> list[tuple[str, list[list]]]:
    def generate_row() -> list:
        first_cell = rng.choice([None, rng.choice(FIRST_COLUMN_VALUES)])
        label = rng.choice([*LABELS, None, None, None, 7])
        return [first_cell, label, *rng.choices(MEASURES, k=7)][
            : rng.choice([0, 1, 4, 9, 9, 9])
        ]

    row_counts = rng.choices([1, 2, 4, 12, 25, 70], k=rng.randint(1, 5))
    return [
        (rng.choice(SHEET_NAMES), [generate_row() for _ in range(row_count)])
        for row_count in row_counts
    ]


def _generate_file(rng: Random) -> bytes:
    valid_file = xlsx(*_generate_sheets(rng))
    invalid_files = [
        b"",
        b"<html>",
        b"<html>",
        valid_file[:-30],
        bytes.fromhex("d0cf11e0"),
        xlsx(("XK", [])),
    ]
    return rng.choice([valid_file] * 5 + invalid_files)


def _generate_workbook_tables(rng: Random) -> dict[str, list[tuple]]:
    rows = []
    for n in range(90):
        metadata = {
            "workbook": n,
            "archive": rng.randint(1, 2),
            "loaded": rng.choice([0, 0, 5, 600]),
        }
        rows += sheet_rows(rng.choice(PERIODS), *_generate_sheets(rng), **metadata)
    folders = [f"{year}/{month}" for year, month in PERIODS] + [
        "2019/03",
        "2019/13",
        "2019/None",
        "19/3",
        "2019/3/x",
    ]
    names = ["a.xlsx", "_b [mới] 100%.xls", ".c%20d.gz", ""]
    paths = [
        f"{KEY_PREFIX}/{folder}/{name}" for folder, name in product(folders, names)
    ] + [f"{KEY_PREFIX}/a", "x/2019/3/a"]
    timestamps = [at(), at(), at(60), at(500_000)]
    measures = [{"name": "near", "col": 2}, {"name": "far", "col": 40}]
    return {
        "sheet_rows": rows,
        "bronze_objects": [
            (n, n % 2, rng.choice(paths), rng.choice(timestamps), _generate_file(rng))
            for n in range(90)
        ],
        "sheet_layouts": [
            ("any title", 201803, 201901, [], False, None, 2, 0, measures),
            ("a/b=c%", 201901, None, ["dautu", "von"], True, "tongso", 1, 1, measures),
        ],
    }


def _generate_crawl_tables(rng: Random) -> dict[str, list[tuple]]:
    fetch_ids = count()

    def generate_fetches(archive: int, url: str, body_factory) -> list[tuple]:
        outcomes = [(200, True)] * 5 + [(200, False), (404, True), (None, False)]
        minute_offsets = [0, 0, 59.99, 60, 60.01, 130]
        return [
            (
                next(fetch_ids),
                archive,
                url,
                at(rng.choice(minute_offsets)),
                status,
                body_factory() if has_body else None,
            )
            for status, has_body in rng.choices(outcomes, k=rng.randint(0, 3))
        ]

    periods = [
        "tháng Một năm 2026",
        "quý III năm 2025",
        "THÁNG MƯỜI HAI NĂM 2025",
        "năm 2025",
        "tháng 2 (sơ bộ)",
    ]
    titles = [f"{REPORT_TITLE} {period}" for period in periods] * 6 + [
        "Thông cáo",
        None,
        None,
        f"{REPORT_TITLE} năm 2024",
    ]
    post_urls = [f"/p{n}" for n in range(14)]
    file_urls = ["/a/t.xlsx", "/b/t.xlsx", "u.xls", "/v.XLSX", "/w.xlsx?v=2"]

    def generate_listing() -> str:
        links = post_urls[:5] * 4 + [None, "/2024"]
        entries = [
            (rng.choice(titles), rng.choice(links)) for _ in range(rng.randint(0, 6))
        ]
        return rng.choice([build_listing_page(*entries)] * 9 + ["<p>bảo trì"])

    def generate_article() -> str:
        return build_article_page(*rng.choices(post_urls + file_urls * 3, k=4))

    tables = {
        "report_archives": [],
        "listing_pages": [],
        "article_pages": [],
        "downloads": [],
    }
    for archive in range(12):
        base_url = f"https://a{archive}.example/(x)+/"
        tables["report_archives"] += [
            (archive, base_url, None, rng.choice([None, "unknown", "Bắc"]))
        ] * (archive != 2)
        for suffix in (
            "",
            "?paged=1",
            "?paged=2",
            "?paged=02",
            "?paged=3",
            "?paged=40000",
            "?paged=999999999",
        ):
            tables["listing_pages"] += generate_fetches(
                archive, base_url + suffix, generate_listing
            )
        for post_url in post_urls:
            tables["article_pages"] += generate_fetches(
                archive, post_url, generate_article
            )
        for file_url in file_urls:
            tables["downloads"] += generate_fetches(
                archive, file_url, lambda: _generate_file(rng)
            )
    return tables


def _facts(rng: Random) -> dict[str, list[tuple]]:
    tables = {"trade_facts": [], "gdp_facts": [], "investment_facts": []}
    for n in range(130):
        year = rng.randint(2018, 2019)
        month = rng.randint(1, 12)
        workbook = (
            1000 + n,
            rng.choice([1, 1, 1, 2, 3]),
            year,
            month,
            at(rng.choice([0, 0, 9])),
        )
        is_annual = (year, month) == (2018, 12)
        for row_pos, lag in product(
            range(rng.choice([1, 5, 5])), range(rng.randint(1, 2))
        ):
            label = rng.choice(LABELS) if row_pos != 1 else "Gạo"
            common_fields = (*workbook, row_pos, ("reported", "restated")[lag])
            trade_year, trade_month = divmod(year * 12 + month - 1 - lag, 12)
            for flow in rng.choice(
                [["import"], ["export"]] + [["import", "export"]] * 9
            ):
                measures = rng.choices(FIGURES, k=2)
                tables["trade_facts"].append(
                    (
                        *common_fields,
                        trade_year,
                        trade_month + 1,
                        flow,
                        label,
                        *measures,
                    )
                )
            if month % 3 == 0:
                quarter_year, quarter = divmod(year * 4 + month // 3 - 1 - lag, 4)
                tables["investment_facts"].append(
                    (
                        *common_fields,
                        quarter_year,
                        quarter + 1,
                        label,
                        rng.choice(FIGURES),
                    )
                )
                period = (
                    (year - lag, None) if is_annual else (quarter_year, quarter + 1)
                )
                for basis in ("current", "constant"):
                    tables["gdp_facts"].append(
                        (
                            *common_fields,
                            *period,
                            basis,
                            label,
                            rng.choice(FIGURES),
                            None,
                        )
                    )
    return tables
