"""Tests for HTML parsing. All pages are synthetic, and many are intentionally malformed."""

import html
import random
from html.entities import html5

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.entities import decode_entities
from tallyhouse.functions.markup import (
    extract_attribute_values,
    extract_element_by_id,
    elements,
    has_start_tag,
    extract_text,
)
from tests.support.compare import evaluate
from tests.support.plain_web import Page


def hrefs(page):
    return extract_attribute_values(page, "a", "href")


def text_of_x(page):
    return extract_text(extract_element_by_id(page, "div", "x"))


def check(spark, column_fn, cases: dict):
    assert dict(zip(cases, evaluate(spark, column_fn, list(cases)))) == cases


def test_extracts_hrefs_regardless_of_case_and_quoting(spark):
    cases = {
        """<a href="1"><A HREF='2'><a class=c href=3><a\nhref = "4" >""": [
            "1",
            "2",
            "3",
            "4",
        ],
        """<a href="it's"><a href='say "x"'><a href=a"b><a href=/x/>""": [
            "it's",
            'say "x"',
            'a"b',
            "/x/",
        ],
        """<a href=" padded "><a href=""><a href><a name=n>""": [" padded ", "", ""],
        """<a data-href="no" hreflang=en href="yes" href="second">""": ["yes"],
        """<a title="x > href='no'"href="yes">""": ["yes"],
        """<abbr href="no"><area href="no"><link href="no"></a href="no">""": [],
        """<a href="?a=1&amp;b=2&copy=3&#38;c">""": ["?a=1&b=2&copy=3&c"],
        """1 < 2 <a href="whole"> <a href="cut""": ["whole"],
        "": [],
        None: None,
    }
    check(spark, hrefs, cases)


def test_ignores_tags_in_comments_scripts_styles_and_attributes(spark):
    cases = {
        """<!-- <a href="no"> -- > --><a href="yes">""": ["yes"],
        """<!--><a href="yes"><!-- unclosed <a href="no">""": ["yes"],
        """<SCRIPT type=x>'<a href="no"><!--' </scripts></Script ><a href="yes">""": [
            "yes"
        ],
        """<style><a href="no"></style><a href="yes"><script><a href="no">""": ["yes"],
        """<img alt='<a href="no"> <!-- <script>'><a href="yes">""": ["yes"],
        """<scripted><a href="yes">""": ["yes"],
    }
    check(spark, hrefs, cases)


def test_element_ends_at_matching_closing_tag(spark):
    cases = {
        """a<div id="x">b<div>c</div>d</div>e<div id="x">f</div>""": "bcd",
        """<DIV class=c ID=x>a<Div>b</DIV>c""": "abc",
        """<div id="x">a<!-- </div> -->b<script>'</div>'</script>c<p title="</div>">d</div>e""": "abcd",
        """<div id="X">no</div><div id="xy">no</div><div data-id="x">no</div><p id="x">no</p>""": "",
        """<div id='x'>a<divider>b</divider>c</div>""": "abc",
        """<div id="x">&am<b>p;</b> &lt;b&gt; &amp;lt; 1 < 2</div>""": "&amp; <b> &lt; 1 < 2",
        """<div id="x">""": "",
    }
    check(spark, text_of_x, cases)


def test_elements_returns_inner_html(spark):
    cases = {
        "<a>x<b>y</b></a> <A name=n></A><a href='</a>'>open": ["x<b>y</b>", "", "open"],
        "none": [],
    }
    check(spark, lambda page: elements(page, "a"), cases)


def test_has_start_tag(spark):
    cases = {
        "<BODY class=x>": True,
        "<body/>": True,
        "</body><bodyguard><!-- <body> -->": False,
        "<body": False,
    }
    check(spark, lambda page: has_start_tag(page, "body"), cases)


def test_decode_entities_matches_stdlib(spark):
    numeric_refs = [
        "&#65;",
        "&#x1F600;",
        "&#X41",
        "&#0;",
        "&#0000065x",
        "&#150;",
        "&#129;",
        "&#xD800;",
        "&#xFEFF;",
    ]
    edge_cases = [
        "&",
        "&&amp",
        "a & b",
        "&;",
        "&#;",
        "&#x;",
        "&nope;",
        "&notit;",
        "&#99999999999999999999;",
        "&amp;amp;",
    ]
    texts = [f"a&{name} z" for name in html5] + numeric_refs + edge_cases
    assert evaluate(spark, decode_entities, texts) == [
        html.unescape(text) for text in texts
    ]


def test_parsing_matches_stdlib_on_random_pages(spark):
    fragments = [
        *(
            '<div id="x">',
            "<DIV id=x class='a b'>",
            "<div>",
            "</div>",
            "</DIV >",
            "<p>",
            "</p>",
            "<br/>",
            "</a>",
        ),
        *(
            '<a href="/1">',
            "<a href='2&amp;3'>",
            "<A class=c HREF=4>",
            '<a title="a > b" href="5">',
            "<a name=n>",
        ),
        *(
            "<!-- <a href=6></div> -->",
            "<script>'<a href=7></div>'</script>",
            "<style>p > a {}</style>",
        ),
        *(
            "<!DOCTYPE x>",
            "word",
            " ",
            "\n",
            "é😀",
            "&amp;",
            "&nbsp;",
            "&#233;",
            "1 < 2",
            ">",
            '"',
            "'",
        ),
    ]
    rng = random.Random(1)
    pages = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    actual = evaluate(
        spark,
        lambda page: F.struct(hrefs(page).alias("a"), text_of_x(page).alias("b")),
        pages,
    )
    for page, (links, text) in zip(pages, actual):
        assert (links, text) == (
            Page(page).hrefs,
            Page(page).find("div", "x").text,
        ), page


@pytest.mark.parametrize(
    "filler", ["<div>", "<", "<a ", "<a x='", "<!--", "<script>", "<b c=d ", "&#", "- "]
)
def test_large_pathological_pages_do_not_overflow_or_hang(spark, filler):
    page = '<div id="x"><a href="first">' + filler * 200_000
    (actual,) = evaluate(
        spark,
        lambda html: F.struct(
            hrefs(html).alias("a"), F.length(text_of_x(html)).alias("b")
        ),
        [page],
    )
    assert actual[0] == ["first"]
    assert actual[1] in (0, len(filler) * 200_000)
