"""All HTTP responses in this module are stubbed; no network requests are made."""

import io
import urllib.request
from email import message_from_string
from itertools import pairwise
from urllib.response import addinfourl

import pytest
from pyspark.sql import functions as F

from tallyhouse.sources.http import WebClient, http_get


class StubSite(urllib.request.HTTPSHandler):
    pages = {
        "/caf%C3%A9%20au%2Flait": (
            200,
            "Content-Type: text/html; charset=latin-1",
            b"caf\xe9",
        ),
        "/odd-charset": (
            200,
            "Content-Type: text/html; charset=nonsense",
            "é".encode(),
        ),
        "/moved": (301, "Location: /odd-charset", b""),
        "/gone": (404, "", b"not here"),
    }

    def https_open(self, request):
        if request.selector not in self.pages:
            raise TimeoutError
        status, headers, body = self.pages[request.selector]
        response = addinfourl(
            io.BytesIO(body), message_from_string(headers), request.full_url, status
        )
        response.msg = "canned"
        return response


@pytest.fixture
def canned_site():
    urllib.request.install_opener(
        urllib.request.build_opener(StubSite, urllib.request.ProxyHandler({}))
    )
    yield
    urllib.request.install_opener(None)


@pytest.mark.parametrize(
    ("url", "response"),
    [
        ("https://wiki.example/café au%2Flait", (200, "café")),
        ("https://wiki.example/moved", (200, "é")),
        ("https://wiki.example/gone", (404, None)),
        ("https://wiki.example/slow", (None, None)),
        ("file:///etc/hostname", (None, None)),
    ],
)
def test_http_get_returns_status_and_body(canned_site, url, response):
    assert http_get(url) == response


def test_rate_limit_is_split_across_workers(spark):
    client = WebClient(
        lambda url: (200, url.upper()), workers=2, requests_per_minute=1200
    )
    urls_df = spark.range(12).select(F.format_string("u%d", "id").alias("url"))
    partitions = client.fetch(urls_df).rdd.glom().collect()
    assert sorted(row.html_content for rows in partitions for row in rows) == sorted(
        f"U{i}" for i in range(12)
    )
    intervals = [
        (b.fetched_at - a.fetched_at).total_seconds()
        for rows in partitions
        for a, b in pairwise(rows)
    ]
    assert min(intervals) > 0.09
