from itertools import product
from urllib.parse import urljoin

from pyspark.sql import functions as F

from tallyhouse.functions.urls import (
    archive_name,
    host,
    in_domain,
    resolve_root_relative_url,
    without_query,
)
from tests.support.compare import evaluate

BASE_URL = "https://user@en.wiki.example:8080/wiki/A/B?q=1#f"


def resolve(href):
    return resolve_root_relative_url(href, F.lit(BASE_URL))


def test_root_relative_url_resolution_matches_urljoin(spark):
    paths = [
        "/" + "/".join(segments)
        for depth in range(5)
        for segments in product([".", "..", "a", ".b"], repeat=depth)
    ]
    hrefs = [path + suffix for path in paths for suffix in ("", "?x=/../y", "#/./z")]
    assert evaluate(spark, resolve, hrefs) == [
        urljoin(BASE_URL, href) for href in hrefs
    ]


def test_resolve_handles_other_hosts_empty_segments_and_relative_paths(spark):
    cases = {
        "//de.wiki.example/w/../x y": "https://de.wiki.example/x y",
        "//de.wiki.example": "https://de.wiki.example",
        "/a//../b": "https://user@en.wiki.example:8080/a/b",
        "http://other.example/a/../b": "http://other.example/a/../b",
        "../notes.html": "../notes.html",
        "": "",
        None: None,
    }
    assert evaluate(spark, resolve, list(cases)) == list(cases.values())


def test_host_extraction_and_domain_matching(spark):
    urls = [
        BASE_URL,
        "http://wiki.example/a b",
        "https://notwiki.example/",
        "https://wiki.example.test/",
        "mailto:a@b",
    ]
    assert evaluate(spark, host, urls) == [
        "en.wiki.example",
        "wiki.example",
        "notwiki.example",
        "wiki.example.test",
        "",
    ]
    assert evaluate(spark, lambda url: in_domain(url, "wiki.example"), urls) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_strips_query_and_fragment(spark):
    assert evaluate(spark, without_query, ["a?b#c", "a#b?c", "A%3F b", "?"]) == [
        "a",
        "a",
        "A%3F b",
        "",
    ]


def test_archive_names(spark):
    urls = ["https://h/a:b", "http://h/a_b?u=https://x", "hthttps://tp://h"]
    assert evaluate(spark, archive_name, urls) == [
        "h_a_b.html",
        "h_a_b?u=x.html",
        "h.html",
    ]
