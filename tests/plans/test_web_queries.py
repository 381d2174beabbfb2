"""Check the crawl queries against a pure-Python reference implementation."""

from collections import Counter, defaultdict
from statistics import mean
from urllib.parse import urlsplit

import pytest

from tallyhouse.plans.web import queries
from tallyhouse.plans.web.page_tables import RULES
from tests.support import plain_web
from tests.support.compare import assert_rows
from tests.support.datasets import read_table_rows


@pytest.fixture
def fetches(data_dir):
    return read_table_rows(data_dir, "page_fetches")


def category_sizes(pages: dict) -> Counter:
    return Counter(name for page in pages.values() for name in set(page.categories))


def test_page_links(result_of, fetches):
    assert_rows(
        result_of(queries.page_links),
        plain_web.enumerate_links(fetches, plain_web.absolute_links),
    )


def test_linked_hosts(result_of, fetches):
    sources_by_host = defaultdict(list)
    for _, src, _, dst in plain_web.enumerate_links(fetches, plain_web.absolute_links):
        sources_by_host[urlsplit(dst).hostname].append(src)
    expected = [
        (
            host,
            host.split(".")[-2:] == ["wiki", "example"],
            len(source_urls),
            len(set(source_urls)),
        )
        for host, source_urls in sources_by_host.items()
    ]
    assert_rows(result_of(queries.linked_hosts), expected)


def test_page_tables_audit(result_of, fetches):
    valid_pages = {
        url: p
        for url, p in plain_web.parse_latest_pages(fetches).items()
        if len(url) <= 768 and len(p.headline) <= 512
    }
    sizes = {
        name: size
        for name, size in category_sizes(valid_pages).items()
        if len(name) <= 255
    }
    row_counts = {
        "pages": len(valid_pages),
        "categories": len(sizes),
        "page_categories": sum(sizes.values()),
    }
    urls = [fetch["url"] for fetch in plain_web.successes(fetches)]
    pages = [
        plain_web.parse(fetch["html_content"]) for fetch in plain_web.successes(fetches)
    ]
    category_names = [name for page in pages for name in page.categories]
    pre_load_checks = [
        ("arriving_url", len(urls), len(urls) - len(set(urls))),
        ("arriving_url_width", len(urls), sum(len(url) > 768 for url in urls)),
        (
            "arriving_headline_width",
            len(pages),
            sum(len(page.headline) > 512 for page in pages),
        ),
        (
            "arriving_category_width",
            len(category_names),
            sum(len(name) > 255 for name in category_names),
        ),
    ]
    post_load_checks = [
        (name, row_counts[rule.table], 0) for name, rule in RULES.items()
    ]
    assert_rows(
        result_of(queries.page_tables_audit), pre_load_checks + post_load_checks
    )


def test_link_graph_edges(result_of, fetches):
    expected = [(*edge, count) for edge, count in plain_web.edges(fetches).items()]
    assert_rows(result_of(queries.link_graph_edges), expected)


def test_crawl_frontier(result_of, fetches):
    fetched = plain_web.get_latest_fetches(fetches)
    attempt_counts = Counter(fetch["url"] for fetch in fetches)
    frontier = Counter(dst for _, dst in plain_web.edges(fetches) if dst not in fetched)
    assert_rows(
        result_of(queries.crawl_frontier),
        [(url, n, attempt_counts[url]) for url, n in frontier.items()],
    )


def test_page_link_rank(result_of, fetches):
    expected = plain_web.reference_page_rank(
        set(plain_web.get_latest_fetches(fetches)), set(plain_web.edges(fetches))
    )
    assert_rows(result_of(queries.page_link_rank), expected)


def test_crawl_from_seed(result_of, fetches):
    assert_rows(result_of(queries.crawl_from_seed), plain_web.crawl(fetches))


def test_fetched_page_validation(result_of, fetches):
    expected = [
        (fetch["fetch_id"], fetch["url"], plain_web.verdict(fetch)) for fetch in fetches
    ]
    assert_rows(result_of(queries.fetched_page_validation), expected)


def test_page_category_links(result_of, fetches):
    mentions = Counter(
        (url, name)
        for url, page in plain_web.parse_latest_pages(fetches).items()
        for name in page.categories
    )
    assert_rows(
        result_of(queries.page_category_links),
        [(*pair, n) for pair, n in mentions.items()],
    )


def test_category_content_report(result_of, fetches):
    pages_by_category = defaultdict(list)
    for page in plain_web.parse_latest_pages(fetches).values():
        for name in set(page.categories):
            pages_by_category[name].append(page)
    expected = [
        (
            name,
            len(pages),
            sum(page.words for page in pages),
            float(mean(page.internal_links for page in pages)),
        )
        for name, pages in pages_by_category.items()
    ]
    assert_rows(result_of(queries.category_content_report), expected)


def test_page_metadata_load(result_of, fetches):
    def build_expected_row(fetch):
        page = plain_web.parse(fetch["html_content"])
        size_bytes = len((fetch["html_content"] or "").encode())
        counts = (len(page.categories), page.internal_links, page.words)
        return (
            fetch["url"],
            page.headline,
            page.categories,
            *counts,
            size_bytes,
            fetch["fetched_at"],
        )

    assert_rows(
        result_of(queries.page_metadata_load),
        map(build_expected_row, plain_web.get_latest_fetches(fetches).values()),
    )


def test_category_incremental_ids(result_of, fetches):
    initial_pages = plain_web.parse_latest_pages(
        [fetch for fetch in fetches if fetch["fetched_at"] < queries.FIRST_LOAD_AT]
    )
    initial_sizes = category_sizes(initial_pages)
    sizes = category_sizes(plain_web.parse_latest_pages(fetches) | initial_pages)

    result_df = result_of(queries.category_incremental_ids)
    assert_rows(
        result_df.drop("category_id"),
        [(name, 1 if name in initial_sizes else 2, n) for name, n in sizes.items()],
    )
    id_load_pairs = sorted(
        (row.category_id, row.first_load) for row in result_df.collect()
    )
    assert id_load_pairs == [
        (i, 1 if i <= len(initial_sizes) else 2) for i in range(1, len(sizes) + 1)
    ]


def test_page_cascade_delete(result_of, fetches):
    last_status = {
        fetch["url"]: fetch["status_code"]
        for fetch in sorted(fetches, key=plain_web.recency)
    }
    pages = plain_web.parse_latest_pages(fetches)
    sizes_after = category_sizes(
        {url: page for url, page in pages.items() if last_status[url] != 404}
    )
    expected = [
        (name, size_before, sizes_after[name])
        for name, size_before in category_sizes(pages).items()
    ]
    assert_rows(result_of(queries.page_cascade_delete), expected)
