"""Tests for extracting links, titles and containers from HTML."""

import html
from html.entities import html5
from random import Random

from pyspark.sql import functions as F

from sheetmill.functions import markup
from sheetmill.operators.listings import extract_container, links_in, titles_in
from tests.support import plain_html
from tests.support.spark import evaluate_expression

CONTAINER_OPEN_TAG = '<div class="archive-container">'
HTML_FRAGMENTS = [
    *(
        CONTAINER_OPEN_TAG,
        "<DIV id=x CLASS='wide archive-container'>",
        "<div class=archive-container>",
        "<div>",
        "</div>",
        "</DIV >",
    ),
    *(
        '<div class="archive-container-head">',
        '<div data-class="archive-container">',
        "<divider>",
    ),
    *(
        "<h3>",
        '<H3 id="t">',
        '<h3 class="tag">',
        "<h3 class>",
        "</h3>",
        "<b>",
        "</b>",
        "<p>",
        "<br/>",
        "</a>",
    ),
    *(
        '<a href="/a?x=1&amp;y">',
        "<A HREF = ' b '>",
        "<a href=c/>",
        "<a href>",
        '<a href="">',
        "<a name=top>",
    ),
    *(
        "<a title='a > b href=\"no\"' href='d\"'>",
        '<a class="x" href="e">',
        '<a data-class="x"\nhref="f" href="g">',
    ),
    *(
        '<abbr href="h">',
        '<img alt="<a href=i>">',
        '<!-- <a href="j"></div><h3> -->',
        f"<script>'{CONTAINER_OPEN_TAG}<h3>'</script>",
    ),
    *("Báo cáo", " \n", "&nbsp;", "t&#7871; ", "&aacute;", "1 < 2 ", "R&D "),
]


def parse_listings(spark, pages):
    return evaluate_expression(
        spark,
        F.struct(titles_in(extract_container("x")), links_in(extract_container("x"))),
        pages,
    )


def test_parsing_matches_stdlib_parser_on_random_markup(spark):
    rng = Random(0)
    pages = [
        "".join(rng.choices(HTML_FRAGMENTS, k=rng.randint(0, 60))) for _ in range(2000)
    ]
    assert evaluate_expression(spark, markup.links("x"), pages) == list(
        map(plain_html.anchors, pages)
    )
    assert parse_listings(spark, pages) == list(map(plain_html.listing, pages))


def test_container_ends_at_matching_closing_tag_or_end_of_page(spark):
    pages = [
        f"<h3>trước</h3>{CONTAINER_OPEN_TAG}<div><h3> a <b>b</b>&nbsp;</h3></div><h3></h3></div>{CONTAINER_OPEN_TAG}<h3>sau</h3></div>",
        f"{CONTAINER_OPEN_TAG}<a href=x><h3>không đóng",
        f"{CONTAINER_OPEN_TAG}</div>",
        '<div class="Archive-Container"><h3>a</h3></div>',
    ]
    assert parse_listings(spark, pages) == [
        (["ab", ""], []),
        (["không đóng"], ["x"]),
        ([], []),
        (None, None),
    ]


def test_entity_decoding_matches_stdlib(spark):
    texts = [f"a&{name} b" for name in html5]
    texts += ["&#7871", "&#x1EBF;", "&#X1f600;", "&#150;", "&#0;", "&#xD800;"]
    texts += ["&#99999999999;", "&#x123456789abcdef01;"]
    texts += [
        "&",
        "&#",
        "&#x;",
        "&&amp;amp;",
        "&nosuch;",
        "&copy2025",
        "&notit;",
        "&ampere;",
    ]
    assert evaluate_expression(
        spark, markup.decode_entities(F.col("x")), texts
    ) == list(map(html.unescape, texts))


def test_query_parameters_are_not_decoded_as_entities(spark):
    assert evaluate_expression(
        spark, markup.links("x"), ['<a href="?a&copy=1&region=2&amp;b">']
    ) == [["?a&copy=1&region=2&b"]]


def test_large_and_malformed_pages_are_fully_parsed(spark):
    # These synthetic pages trigger stack overflow or catastrophic backtracking in a naive regex.
    repeat_count = 50_000
    pages = [
        CONTAINER_OPEN_TAG
        + "<div><p>x</div>" * repeat_count
        + "<a "
        + "x=y " * repeat_count
        + "href=last><h3>"
        + "<b>a</b>" * repeat_count,
        CONTAINER_OPEN_TAG
        + "<a href=last>"
        + "<a x='" * repeat_count
        + "<" * repeat_count,
        CONTAINER_OPEN_TAG + "<a href=last>" + "<!--" * repeat_count,
        CONTAINER_OPEN_TAG + "<a href=last>" + "<script " * repeat_count,
    ]
    assert parse_listings(spark, pages) == [
        (["a" * repeat_count], ["last"]),
        *[([], ["last"])] * 3,
    ]
