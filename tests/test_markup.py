"""Tests for browser-compatible HTML parsing. All pages and contacts are synthetic."""

import time
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.functions import markup
from orderloom.functions.html_page import Page, create_initial_step
from orderloom.operators import pages
from orderloom.schemas import CAPTURES
from tests.brute_force.pages import fields_of
from tests.support import create_df, collect_by_key

TARGET = markup.first_text(markup.any_of(class_token="x"))
BODY = markup.first_text(markup.any_of(tags=("body",)))


def read(extractor: markup.Extractor, html: str):
    return extractor.read(Page(html, create_initial_step(extractor.selectors)))


def create_detail_captures_df(spark, *html_pages):
    rows = (
        {"capture_id": index, "kind": "detail", "url": "", "html": html}
        for index, html in enumerate(html_pages)
    )
    return create_df(spark, CAPTURES, rows)


@pytest.mark.parametrize(
    "html, text",
    [
        ("<B CLASS=x>a <i>b</i>c</b>d", "a bc"),
        ("<b class='X'>no</b><b class='y\tx'>&nbsp;a &amp;&#35; b\n</b>", "a &# b"),
        ('<b title="a > b" class="x">1 < 2</b>', "1 < 2"),
        ("<b class=y class=x>no</b>", ""),
        ("<!-- <b class=x>no</b> --><b class=x>a<!-- b -->c</b>", "ac"),
        (
            "<script>'<b class=x>no</b>'</script><b class=x><SCRIPT>a &amp; </b></script>!</b>",
            "a &amp; </b>!",
        ),
        ("<b class=x><textarea><i>&lt;</textarea></b>", "<i><"),
        ("<img class=x>after", ""),
        pytest.param(
            f"<b class=x>&#{'0' * 5000}65;&#{'9' * 5000};</b>",
            "A\N{REPLACEMENT CHARACTER}",
            id="overlong",
        ),
        ("<div class=x>a<br>b<span/>c</div>d", "abc"),
        ("<ul><li class=x>a<ul><li>b<li>c</ul>d<li>e</ul>", "abcd"),
        ("<p class=x>a<b>b<div>c</div>", "ab"),
        ("<dl><dt class=x>a<dd>b</dl>", "a"),
        (
            "<table><tr class=x><td>a<td>b<table><tr><td>c</table>d<tr><td>e</table>",
            "abcd",
        ),
        ("<h1 class=x>a</h2>b", "a"),
        ("<div class=x>a</span>b</div>c", "ab"),
        ("<div class=x>a<svg><path d='M0'/></svg>b</div>c", "ab"),
        ("<svg><title/></svg><h1 class=x>#2</h1>", "#2"),
        ("<svg><defs><style a='>'/><path class=x /></defs>no</svg><h1>#2</h1>", ""),
        (
            "<svg><g><style/></g></svg><script/><i class=x>no</i></script><h1 class=x>#2</h1>",
            "#2",
        ),
        ("<template><h2 class=x>{{name}}</h2></template><h2 class=x>Ann</h2>", "Ann"),
        ("<p class=x>a<template>b</p><table><div>c</template>d</p>e", "ad"),
        ("<h1 class=x>Order <span><h2>Ann</h2></span> #123</h1>", "Order Ann #123"),
        ("<h1 class=x>Order<h2>Ann</h2>", "Order"),
        ("<iframe><h1 class=x>#1</h1></iframe><h1 class=x>#2</h1>", "#2"),
        ("<div class=x>cut off <a href='/orders", "cut off"),
    ],
)
def test_element_text(html, text):
    assert read(TARGET, html) == text


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("bare text", "bare text"),
        (
            "<!DOCTYPE html><html><head><title>t</title><script>s</script></head></html>",
            "",
        ),
        ("<head><title>t</title><h1>no body tag</h1>", "no body tag"),
        (
            "<head><template><p>a<template>b</template></template><title>t</title><script>s</script><body>c",
            "c",
        ),
        ("<head><template><p>never closed", ""),
        ("<textarea>a</textarea>b", "ab"),
        ("<html><head><style>s</style><body>a<body>b</body></html>c", "abc"),
    ],
)
def test_body_text(html, text):
    assert read(BODY, html) == text


@pytest.mark.parametrize(
    "row",
    ["<div class=order-item><h3>Tea</h3>", "<span class=order-item><h3>Tea</h3></b>"],
)
def test_unclosed_rows_are_parsed_in_linear_time(row):
    def measure_parse_seconds(html: str) -> float:
        start_time = time.process_time()
        assert (
            len(
                read(
                    markup.extract_row_texts(
                        pages.ITEM_ROW_SELECTOR, pages.ITEM_FIELD_SELECTORS
                    ),
                    html * 16_000,
                )
            )
            == 16_000
        )
        return time.process_time() - start_time

    assert measure_parse_seconds(row) < 30 * measure_parse_seconds(
        "<div class=order-item><h3>Tea</h3></div>"
    )


@pytest.mark.parametrize(
    "html, text",
    [
        ("<dt> CUSTID </dt> skipped <dd>1</dd><dd>2</dd>", "1"),
        ("<dt><b>CUST</b>ID</dt><dd>1</dd>", "1"),
        ("<dt>&#67;USTID</dt><dd>1</dd>", "1"),
        ("<dt><b>CUSTID</b></dt><dd>1</dd>", ""),
        ("<b>CUSTID</b><br><i>1</i>", ""),
        ("<p hidden><b>CUSTID</b><i>1</i></p><b>CUSTID</b><i>2</i>", "2"),
        ("<p style='Visibility : HIDDEN'><b>CUSTID</b><i>1</i></p>", None),
        ("<title>CUSTID</title><body>CUSTID</body>", None),
        ("<div><script>CUSTID</script></div><i>1</i>", None),
        ("<b>CUSTID:</b><i>1</i><b>Custid</b>", None),
    ],
)
def test_text_after_label(html, text):
    assert read(markup.text_after_label("CUSTID"), html) == text


_fragments = st.recursive(
    st.sampled_from(
        [
            "",
            " ",
            "a",
            "CUSTID",
            "CUST",
            "ID",
            "&lt;",
            "<br>",
            "<!-- <h2> -->",
            "<script>1<2</script>",
        ]
    ),
    lambda children: st.one_of(
        st.lists(children, max_size=4).map("".join),
        st.builds(
            "<{0}{1}>{2}</{0}>".format,
            st.sampled_from(["div", "SPAN", "strong"]),
            st.sampled_from(
                [
                    "",
                    " hidden",
                    " class=order-item",
                    " class='a brand'",
                    ' data-test-id="dc-name"',
                ]
            ),
            children,
        ),
    ),
    max_leaves=25,
)


@given(_fragments)
def test_well_nested_html_matches_reference_tree_parser(fragment):
    html = f"<body>{fragment}</body>"
    expected = fields_of(html)
    assert read(BODY, html) == expected["body_text"]
    assert (
        read(markup.first_text(pages.CUSTOMER_NAME_SELECTOR), html)
        == expected["customer_name"]
    )
    assert (read(markup.text_after_label("CUSTID"), html) or None) == expected[
        "customer_id"
    ][0]
    product_names = [
        row[0]
        for row in read(
            markup.extract_row_texts(
                pages.ITEM_ROW_SELECTOR, pages.ITEM_FIELD_SELECTORS
            ),
            html,
        )
        if row[0]
    ]
    assert product_names == [item["product_name"] for item in expected["line_items"]]


@given(st.text(alphabet="<>/!-='\" abp&;", max_size=40))
def test_malformed_markup_does_not_raise(html):
    assert isinstance(read(BODY, html), str)


@pytest.mark.parametrize(
    "extract, column, cases",
    [
        (
            pages.extract_phone,
            "phone",
            {
                "<a href='tel: tel:1 '></a>202-555-0101": ("1", "link"),
                "<a href='tel:'></a><a href='tel:2'></a>(202)&nbsp;555-0101": (
                    "(202)\xa0555-0101",
                    "text",
                ),
                "<a href='TEL:1'></a><a hidden href='tel:1'></a>2025550101 (202)555-0101": (
                    None,
                    None,
                ),
            },
        ),
        (
            pages.extract_email,
            "email",
            {
                "<a href='mailto:A@example.com?subject=x&copy=1'>": (
                    "A@example.com?subject=x&copy=1",
                    "link",
                ),
                "<p>to A.b+c@Example.com<b>Phone</b>.": (
                    "A.b+c@Example.comPhone",
                    "text",
                ),
                "<title>a@example.com</title>a@localhost": (None, None),
            },
        ),
        (
            pages.extract_customer_id,
            "customer_id",
            {
                "<b>CUSTID</b><i>1</i><i data-test-id=custid-value>x2</i>": (
                    "x2",
                    "value",
                ),
                "<p><b>CUSTID</b>: 1234567890123</p>": ("123456789012", "text"),
                "<p><b>CUSTID</b> is shown below 1234567</p>": (None, None),
                "<p>CUSTID: <i data-test-id=custid-value>1234567</i></p>": (None, None),
            },
        ),
    ],
)
def test_extraction_fallbacks(spark, extract, column, cases):
    actual = collect_by_key(
        extract(create_detail_captures_df(spark, *cases)),
        "capture_id",
        column,
        "found_by",
    )
    assert {html: actual[capture_id] for capture_id, html in enumerate(cases)} == cases


def test_customer_id_label_is_configurable(spark):
    result_df = pages.extract_customer_id(
        create_detail_captures_df(spark, "<p><b>Id (no.)</b> 1234567</p>"),
        id_label="Id (no.)",
    )
    assert collect_by_key(result_df, "capture_id", "customer_id") == {0: "1234567"}


def test_page_with_invalid_utf8_is_parsed(spark):
    invalid_utf8_df = create_detail_captures_df(spark, "").withColumn(
        "html", F.lit(b"<h2>Jos\xe9</h2>").cast("string")
    )
    assert collect_by_key(
        pages.extract_customer_name(invalid_utf8_df), "capture_id", "customer_name"
    ) == {0: "Jos\ufffd"}


def test_large_page_is_parsed_without_truncation(spark):
    items_html = "".join(
        f"<li class=order-item><h3>Tea {index}</h3><i class=total>$2</i>"
        for index in range(20_000)
    )
    html = f"<h1>Order #007</h1><script>'{'A' * 500_000}'</script><ul>{items_html}</ul> last@example.com"
    page = collect_by_key(
        pages.extract_order_details(create_detail_captures_df(spark, html)),
        "capture_id",
    )[0]
    assert (page["order_key"]["order_id"], page["customer"]["email"]) == (
        "007",
        "last@example.com",
    )
    assert len(page["line_items"]) == 20_000
    assert tuple(page["line_items"][-1].values()) == (
        "Tea 19999",
        None,
        "",
        None,
        Decimal(0),
        1,
        Decimal(2),
    )
