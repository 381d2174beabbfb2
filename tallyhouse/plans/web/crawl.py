"""A breadth-first crawl that can be stopped and resumed."""

import logging
from itertools import count
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.graph import partition_and_cache_edges
from tallyhouse.operators.skew import SALT_COLUMN, Salting, join_lookup
from tallyhouse.plans.web.archive import Archive
from tallyhouse.plans.web.fetches import (
    FETCH_LOG_SCHEMA,
    Fetcher,
    fetch_log,
    is_successful_fetch,
)
from tallyhouse.plans.web.links import build_link_graph, extract_site_links
from tallyhouse.plans.web.site import Site
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sources.durable import TableSet

log = logging.getLogger(__name__)


class PageSource(Protocol):
    """Interface that supplies a crawl with the pages of a ``site``."""

    site: Site

    def visit(self, frontier: DataFrame) -> DataFrame:
        """Return the outgoing links of the pages in ``frontier``, with the target URL in ``dst``."""

    def fetches(self) -> DataFrame:
        """Return all fetch attempts, including those for every URL visited so far."""

    def release(self) -> None:
        """Release any data cached between visits."""


class RecordedPages:
    """A page source backed by a table of recorded fetches. It reads the HTML and shuffles the links only once."""

    def __init__(self, fetches: DataFrame, site: Site):
        self.site = site
        self._fetches = fetches
        self._edges: DataFrame | None = None
        self._hubs: Salting | None = None

    def visit(self, frontier: DataFrame) -> DataFrame:
        if self._edges is None:
            edges = materialize(
                build_link_graph(self._fetches, self.site).select("src", "dst")
            )
            self._edges, self._hubs = partition_and_cache_edges(edges)
        salted_frontier = self._hubs.repeat(frontier.select(F.col("url").alias("src")))
        return self._edges.join(salted_frontier, ["src", SALT_COLUMN], "left_semi")

    def release(self) -> None:
        if self._edges is not None:
            self._edges.unpersist()
            self._edges = None

    def fetches(self) -> DataFrame:
        return self._fetches


class LivePages:
    """A page source that fetches pages over HTTP on demand."""

    def __init__(self, fetcher: Fetcher, site: Site):
        self.site = site
        self._fetcher = fetcher

    def visit(self, frontier: DataFrame) -> DataFrame:
        return extract_site_links(self._fetcher.fetch(frontier), self.site)

    def fetches(self) -> DataFrame:
        return self._fetcher.fetches()

    def release(self) -> None:
        """Do nothing, as no data is cached between visits."""


class Crawl:
    """The state and outputs of one crawl, persisted in ``folder``.

    Each BFS level is one commit, labelled with its depth. The seen set is the union of all levels and the
    frontier is the deepest level, so the two stay consistent after an interruption.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.archive = Archive(spark, f"{folder}/archive")
        self._levels = TableSet(
            spark, f"{folder}/seen", {"urls": "url string, depth int"}
        )
        self._outputs = TableSet(
            spark,
            f"{folder}/outputs",
            {
                "visits": "url string, depth int, outcome string",
                "fetch_log": FETCH_LOG_SCHEMA,
            },
        )

    def seen(self) -> DataFrame:
        return self._levels.read("urls")

    def depth(self) -> int | None:
        """Return the depth of the frontier, or ``None`` if the crawl has not started."""
        labels = [commit.label for commit in self._levels.commits.history()]
        return max((int(label) for label in labels if label.isdigit()), default=None)

    def fetch_log(self) -> DataFrame:
        return self._outputs.read("fetch_log")

    def run(self, page_source: PageSource) -> DataFrame:
        """Follow links until no new URLs are found, then write the fetch log and the archive.

        Returns each reached ``url`` with its ``depth`` (shortest distance from the start URL) and its ``outcome``:
        ``fetched``, ``failed`` or ``missing``.
        """
        seed = self.spark.range(1).select(
            F.lit(page_source.site.start_url).alias("url"), F.lit(0).alias("depth")
        )
        self._levels.append({"urls": seed}, label="0")
        try:
            self._search(page_source)
        finally:
            page_source.release()
        self._write_outputs(page_source.fetches())
        return self._outputs.read("visits")

    def _search(self, page_source: PageSource) -> None:
        for depth in count(self.depth()):
            seen_urls = self.seen()
            frontier = self._levels.read("urls", latest_only=True).where(
                F.col("depth") == depth
            )
            if frontier.isEmpty():
                return
            log.info("Visiting the urls at depth %d", depth)
            linked_urls = (
                page_source.visit(frontier).select(F.col("dst").alias("url")).distinct()
            )
            unseen_urls = linked_urls.join(seen_urls, "url", "left").where(
                F.col("depth").isNull()
            )
            self._levels.append(
                {"urls": unseen_urls.withColumn("depth", F.lit(depth + 1))},
                label=str(depth + 1),
            )

    def _write_outputs(self, fetches: DataFrame) -> None:
        outcome = (
            F.when(F.bool_or(is_successful_fetch()), "fetched")
            .otherwise("failed")
            .alias("outcome")
        )
        visits = (
            self.seen()
            .join(fetches.groupBy("url").agg(outcome), "url", "left")
            .fillna("missing", ["outcome"])
        )
        crawled_fetches = join_lookup(fetches, self.seen(), "url", "left_semi")
        outputs = {"visits": visits, "fetch_log": fetch_log(crawled_fetches).distinct()}
        run_concurrently(
            self.spark,
            [
                lambda: self.archive.store(crawled_fetches, label="complete"),
                lambda: self._outputs.append(outputs, label="complete"),
            ],
        )
