"""All pages and responses in this module are synthetic; no network requests are made."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import enforce_constraints
from tallyhouse.plans.web import page_tables
from tallyhouse.plans.web.archive import Archive
from tallyhouse.plans.web.crawl import Crawl, LivePages, RecordedPages
from tallyhouse.plans.web.fetches import FETCHES_SCHEMA, Fetcher, routes
from tallyhouse.plans.web.metadata import (
    pages_from_fetches,
    first_versions,
    latest_versions,
    page_metadata,
)
from tallyhouse.plans.web.page_tables import RULES, PageTables, load_html_folder
from tallyhouse.plans.web.site import Site
from tallyhouse.plans.web.validation import open_quarantine, validate_fetches
from tallyhouse.sources.http import WebClient
from tallyhouse.sources.relational import Database
from tests.support.compare import assert_rows, settings

WIKI_PREFIX = "https://w.example/wiki/"
SITE = Site(WIKI_PREFIX, f"{WIKI_PREFIX}A")


def make_article_html(
    headline: str = "", links: str = "", categories: tuple[str, ...] = ()
) -> str:
    anchors = "".join(f'<a href="/wiki/{name}#top">word</a> ' for name in links)
    category_anchors = "".join(f"<a>{name}</a>" for name in ("Categories", *categories))
    return (
        f'<title>t</title><body><h1 id="firstHeading">{headline}</h1>'
        f'<div id="mw-content-text">{anchors}</div><div id="mw-normal-catlinks">{category_anchors}</div>'
    )


def make_fetches_df(spark, *attempts: tuple, first_id: int = 1):
    """Build a fetches DataFrame from ``(page name, status, body)`` tuples, timestamped one minute apart."""
    rows = [
        (
            fetch_id,
            WIKI_PREFIX + name,
            status,
            body,
            datetime(2024, 2, 1) + timedelta(minutes=fetch_id),
        )
        for fetch_id, (name, status, body) in enumerate(attempts, first_id)
    ]
    return spark.createDataFrame(rows, FETCHES_SCHEMA)


class FlakyPages(RecordedPages):
    """Page source that records visited URLs and fails on its first visit at depth 2."""

    def __init__(self, fetches, site):
        super().__init__(fetches, site)
        self.visited, self.has_failed = [], False

    def visit(self, frontier):
        if frontier.first().depth == 2 and not self.has_failed:
            self.has_failed = True
            raise ConnectionError
        self.visited += [row.url for row in frontier.collect()]
        return super().visit(frontier)


def test_interrupted_crawl_resumes_without_revisiting_pages(spark, tmp_path):
    attempts = [
        ("A", 200, make_article_html(links="ABB")),
        ("B", 200, make_article_html(links="AC")),
        ("B", 200, make_article_html(links="D")),
    ]
    attempts += [
        ("C", 503, make_article_html(links="E")),
        ("E", 200, make_article_html(links="A")),
    ]
    pages = FlakyPages(make_fetches_df(spark, *attempts), SITE)
    with pytest.raises(ConnectionError):
        Crawl(spark, str(tmp_path)).run(pages)

    crawl = Crawl(spark, str(tmp_path))
    expected = [
        ("A", 0, "fetched"),
        ("B", 1, "fetched"),
        ("C", 2, "failed"),
        ("D", 2, "missing"),
    ]
    for _ in range(2):
        assert_rows(
            crawl.run(pages),
            [(WIKI_PREFIX + name, depth, outcome) for name, depth, outcome in expected],
        )
    assert sorted(pages.visited) == [WIKI_PREFIX + name for name in "ABCD"]
    assert_rows(
        crawl.fetch_log(),
        [(f"{WIKI_PREFIX}A", "fetched"), (f"{WIKI_PREFIX}B", "fetched")],
    )
    assert_rows(
        crawl.archive.read().select("html_content"),
        [(attempts[0][2],), (attempts[2][2],)],
    )


def test_visit_shuffles_frontier_but_not_links(spark):
    pages = RecordedPages(
        make_fetches_df(
            spark,
            ("A", 200, make_article_html(links="B")),
            ("B", 200, make_article_html(links="C")),
        ),
        SITE,
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        links_df = pages.visit(
            spark.createDataFrame([(f"{WIKI_PREFIX}A",)], "url string")
        ).select("dst")
        assert_rows(links_df, [(f"{WIKI_PREFIX}B",)])
        plan = links_df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan.partition("InMemoryTableScan")[0]
    pages.release()


def test_live_crawl_retries_failures_up_to_max_attempts(spark, tmp_path):
    bodies = {"A": make_article_html(links="BC"), "B": make_article_html(links="A")}

    def fake_get(url: str):
        name = url[-1]
        if name == "B" and not (tmp_path / "tried").exists():
            (tmp_path / "tried").touch()
            return None, None
        return (200, bodies[name]) if name in bodies else (503, None)

    fetcher = Fetcher(
        spark,
        f"{tmp_path}/fetches",
        WebClient(fake_get, workers=2, requests_per_minute=1e6),
    )
    visits_df = Crawl(spark, f"{tmp_path}/crawl").run(LivePages(fetcher, SITE))
    assert_rows(
        visits_df,
        [
            (f"{WIKI_PREFIX}A", 0, "fetched"),
            (f"{WIKI_PREFIX}B", 1, "fetched"),
            (f"{WIKI_PREFIX}C", 1, "failed"),
        ],
    )

    fetcher.fetch(visits_df)
    expected = [
        (f"{WIKI_PREFIX}A", "done", 1, 0, 200),
        (f"{WIKI_PREFIX}B", "done", 2, 1, 200),
        (f"{WIKI_PREFIX}C", "dead", 3, 3, 503),
    ]
    assert_rows(routes(fetcher.fetches()), expected)
    assert_rows(
        fetcher.fetches().select("fetch_id"), [(fetch_id,) for fetch_id in range(1, 7)]
    )


def test_archive_keeps_latest_write_per_file_name(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    initial_df = make_fetches_df(
        spark,
        ("a/b", 200, "one"),
        ("a:b", 200, "twö"),
        ("a:b", 404, "gone"),
        ("c", 200, "old"),
    )
    for fetches_df in (
        initial_df,
        make_fetches_df(spark, ("c", 200, None), first_id=9),
        initial_df,
    ):
        archive.store(fetches_df)
    assert_rows(
        archive.read().drop("url", "fetched_at"),
        [
            ("w.example_wiki_a_b.html", 2, 4, 2, 2, "twö"),
            ("w.example_wiki_c.html", 9, 0, 2, 1, None),
        ],
    )


def test_archive_counts_file_name_collisions_across_loads(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    for fetch_id, name in enumerate(["a/b", "a:b"]):
        archive.store(make_fetches_df(spark, (name, 200, name), first_id=fetch_id))
    assert_rows(
        archive.read().select("html_content", "write_count", "url_count"),
        [("a:b", 2, 2)],
    )


def test_invalid_fetches_are_quarantined_with_their_body(spark, tmp_path):
    bodies = [
        make_article_html(links="AB"),
        make_article_html(links="A"),
        "<!-- <title> --><body>",
        "\N{NO-BREAK SPACE}\n",
    ]
    fetches_df = make_fetches_df(
        spark,
        *(("A", 200, body) for body in bodies),
        ("A", 203, bodies[0]),
        ("A", None, None),
    )
    quarantine = open_quarantine(spark, str(tmp_path))
    validation_df = validate_fetches(fetches_df, quarantine, min_words=2).drop("url")
    assert_rows(
        validation_df,
        enumerate(
            ["valid", "too_short", "missing_tags", "empty", "bad_status", "bad_status"],
            1,
        ),
    )
    assert_rows(
        quarantine.read().select("fetch_id", "html_content"),
        enumerate([*bodies[1:], bodies[0], None], 2),
    )


def read_page_categories(tables: PageTables):
    links_df = tables.read("page_categories").join(tables.read("pages"), "page_id")
    return links_df.join(tables.read("categories"), "category_id").select(
        "headline", "category_name"
    )


def load(spark, tables: PageTables, **categories: tuple[str, ...]) -> None:
    attempts = [
        (name, 200, make_article_html(name, categories=category_names))
        for name, category_names in categories.items()
    ]
    tables.load(pages_from_fetches(make_fetches_df(spark, *attempts)))


def test_load_leaves_existing_rows_unchanged(spark, tmp_path):
    tables = PageTables(spark, str(tmp_path))
    load(spark, tables, A=("x", " x ", ""))
    rows_before = {
        name: set(df.collect()) for name, df in tables.related_tables().items()
    }
    for _ in range(2):
        load(spark, tables, A=("changed",), B=("x", "X"))
    assert all(
        rows_before[name] < set(df.collect())
        for name, df in tables.related_tables().items()
    )
    assert_rows(
        read_page_categories(tables), [("A", "x"), ("A", ""), ("B", "x"), ("B", "X")]
    )
    assert_rows(tables.read("loads"), [(1, 1, 2), (2, 2, 3)])
    enforce_constraints(tables.related_tables(), RULES)


@pytest.mark.parametrize(
    ("pick_version", "broadcast_bytes", "winner"),
    [(latest_versions, "10m", 4), (first_versions, "-1", 2)],
)
def test_existing_pages_and_superseded_versions_are_not_parsed(
    spark, tmp_path, monkeypatch, pick_version, broadcast_bytes, winner
):
    tables = PageTables(spark, str(tmp_path))
    parsed_ids = set()
    load(spark, tables, A=("x",))

    def spy_page_metadata(df, layout):
        parsed_ids.update(row.fetch_id for row in df.collect())
        return page_metadata(df, layout)

    monkeypatch.setattr(page_tables, "page_metadata", spy_page_metadata)
    pages_df = pages_from_fetches(
        make_fetches_df(
            spark, *((name, 200, make_article_html(name)) for name in "ABBBC")
        )
    )
    pages_df = pages_df.withColumn(
        "last_modified", F.when(F.col("fetch_id") != 5, F.col("last_modified"))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        loaded_df = tables.load(pages_df.union(pages_df), pick_version)
    assert parsed_ids == {winner, 5}
    assert_rows(loaded_df.select("fetch_id", "headline"), [(winner, "B"), (5, "C")])


def test_deletes_cascade_and_ids_are_not_reused(spark, tmp_path):
    tables = PageTables(spark, str(tmp_path))
    load(spark, tables, A=("x", "y"), B=("x", "z"))
    tables.delete_categories(spark.createDataFrame([("x",)], "category_name string"))
    tables.delete_pages(spark.createDataFrame([(f"{WIKI_PREFIX}B",)], "url string"))
    assert_rows(
        tables.category_sizes().select("category_name", "page_count"),
        [("y", 1), ("z", 0)],
    )
    load(spark, tables, C=("x",))
    assert_rows(tables.read("page_categories").where(F.col("page_id") > 2), [(3, 4)])


def test_values_exceeding_max_length_are_quarantined_once(spark, tmp_path):
    too_long_name = "u" * (769 - len(WIKI_PREFIX))
    max_length_name = "u" * (768 - len(WIKI_PREFIX))
    attempts = [
        (too_long_name, 200, make_article_html("h")),
        ("A", 200, make_article_html("h" * 513)),
    ]
    attempts += [
        (
            max_length_name,
            200,
            make_article_html("é" * 512, categories=("c" * 255, "c" * 256)),
        )
    ]
    tables = PageTables(spark, str(tmp_path))
    assert [
        tables.load(pages_from_fetches(make_fetches_df(spark, *attempts))).count()
        for _ in range(2)
    ] == [3, 2]
    assert_rows(read_page_categories(tables), [("é" * 512, "c" * 255)])
    reasons = {
        too_long_name: "url too long",
        "A": "headline too long",
        max_length_name: "category name too long",
    }
    assert_rows(
        tables.read("quarantine").drop("value"),
        [(WIKI_PREFIX + name, reason) for name, reason in reasons.items()],
    )


def test_only_page_with_too_many_unclosed_links_is_quarantined(spark, tmp_path):
    unclosed_html = {
        count: f'<div id="mw-normal-catlinks">{"<a>x" * count}</div>'
        for count in (3, 200_000)
    }
    attempts = [
        ("A", 200, unclosed_html[3]),
        ("B", 200, unclosed_html[200_000]),
        ("C", 200, make_article_html(categories=("c",) * 50_000)),
    ]
    tables = PageTables(spark, str(tmp_path))
    categories_df = tables.load(
        pages_from_fetches(make_fetches_df(spark, *attempts))
    ).select("url", "categories")
    assert_rows(
        categories_df,
        [
            (f"{WIKI_PREFIX}A", ["xx", "x"]),
            (f"{WIKI_PREFIX}B", None),
            (f"{WIKI_PREFIX}C", ["c"] * 50_000),
        ],
    )
    assert_rows(
        tables.read("pages").select("url"), [(f"{WIKI_PREFIX}A",), (f"{WIKI_PREFIX}C",)]
    )
    assert_rows(
        tables.read("quarantine").drop("value"),
        [(f"{WIKI_PREFIX}B", "too many unclosed category links")],
    )


@pytest.fixture
def database(spark, tmp_path) -> Database:
    """Return an in-memory Derby database embedded in the Spark process, so no server is needed."""
    spark._jvm.System.setProperty("derby.stream.error.file", f"{tmp_path}/derby.log")
    return Database(f"jdbc:derby:memory:{tmp_path.name};create=true", connections=2)


def test_database_copy_enforces_keys_and_propagates_deletes(spark, tmp_path, database):
    tables = PageTables(spark, f"{tmp_path}/tables")
    load(spark, tables, A=("x", "y"))
    tables.copy_to(database)
    tables.delete_pages(spark.createDataFrame([(f"{WIKI_PREFIX}A",)], "url string"))
    load(spark, tables, A=("z",))
    tables.copy_to(database)
    assert_rows(
        database.read(spark, "pages", "page_id", 2).select("page_id", "url"),
        [(2, f"{WIKI_PREFIX}A")],
    )
    assert_rows(database.read(spark, "page_categories", "page_id", 2), [(2, 3)])
    for link, violation in {(2, 3): "duplicate key", (1, 3): "foreign key"}.items():
        with pytest.raises(Exception, match=violation):
            database.append(
                spark.createDataFrame([link], "page_id bigint, category_id bigint"),
                "page_categories",
            )


def test_loads_html_folder_into_database(spark, tmp_path, database):
    folder = tmp_path / "html"
    folder.mkdir()
    (folder / "binary.html").write_bytes(b"\xff\xfe<h1>")
    (folder / "notes.txt").write_text(make_article_html("ignored"))
    for name in "AB":
        (folder / f"{name}.html").write_text(
            make_article_html(name, "XY", ("shared", name))
        )
        load_html_folder(spark, str(folder), f"{tmp_path}/tables", database)

    size_bytes = (folder / "A.html").stat().st_size
    pages_df = database.read(spark, "pages", "page_id", 2).drop(
        "fetch_id", "last_modified", "processed_at"
    )
    assert_rows(
        pages_df,
        [
            (1, "A.html", "A", 2, 2, 2, size_bytes),
            (2, "B.html", "B", 2, 2, 2, size_bytes),
        ],
    )
    assert database.read(spark, "categories", "category_id", 3).count() == 3
    assert database.read(spark, "page_categories", "page_id", 2).count() == 4
    assert_rows(
        PageTables(spark, f"{tmp_path}/tables").read("quarantine"),
        [("binary.html", "unreadable page", None)],
    )
