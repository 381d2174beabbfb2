"""Queries that run each streaming job to completion on a data folder's tables, writing to a new scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.landing.store import ItemStore
from tallyhouse.plans.music.schemas import PLAYS_SCHEMA
from tallyhouse.plans.web.fetches import FETCHES_SCHEMA, MAX_FAILURES
from tallyhouse.plans.web.metadata import pages_from_fetches
from tallyhouse.plans.web.page_tables import NO_LIMITS, PageTables
from tallyhouse.plans.web.site import EXAMPLE_WIKI, Site
from tallyhouse.scratch import create_scratch_folder
from tallyhouse.sources.folders import FILES_SCHEMA
from tallyhouse.sources.tables import read_table, stream_table
from tallyhouse.streaming.breaker import WINDOW_SECONDS, CircuitBreaker
from tallyhouse.streaming.crawler import FetchQueue, FetchRate, FetchRouter, LinkStream
from tallyhouse.streaming.ingest import ingest_files, ingest_pages
from tallyhouse.streaming.kpi import GenreKpi


def _fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "page_fetches", FETCHES_SCHEMA)


def stream_page_links(
    spark: SparkSession, data_dir: str, site: Site = EXAMPLE_WIKI
) -> DataFrame:
    """Return the normalized article links from all fetched pages."""
    link_stream = LinkStream(spark, create_scratch_folder(spark, "links"))
    link_stream.start(_fetches(spark, data_dir), site).awaitTermination()
    return link_stream.read()


def stream_unseen_urls(
    spark: SparkSession, data_dir: str, site: Site = EXAMPLE_WIKI
) -> DataFrame:
    """Return the fetch queue, with one row per discovered URL."""
    queue = FetchQueue(spark, create_scratch_folder(spark, "queue"))
    queue.start(_fetches(spark, data_dir), site).awaitTermination()
    return queue.read()


def stream_fetch_routing(
    spark: SparkSession, data_dir: str, max_failures: int = MAX_FAILURES
) -> DataFrame:
    """Return the combined done, retry and dead-letter tables."""
    router = FetchRouter(spark, create_scratch_folder(spark, "routes"))
    for query in router.start(_fetches(spark, data_dir), max_failures):
        query.awaitTermination()
    return router.read()


def stream_fetch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request and failure counts per minute, flagging minutes over the crawler's rate limit."""
    fetch_rate = FetchRate(spark, create_scratch_folder(spark, "rate"))
    fetch_rate.start(_fetches(spark, data_dir)).awaitTermination()
    return fetch_rate.read()


def stream_circuit_breaker(
    spark: SparkSession,
    data_dir: str,
    min_failures: int = MAX_FAILURES,
    window_seconds: float = WINDOW_SECONDS,
) -> DataFrame:
    """Return the periods when recent failures were at or above the threshold for pausing fetches."""
    breaker = CircuitBreaker(
        spark, create_scratch_folder(spark, "breaker"), min_failures, window_seconds
    )
    breaker.start(_fetches(spark, data_dir)).awaitTermination()
    return breaker.read()


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the first successful fetch of each URL and return the page table."""
    folder = create_scratch_folder(spark, "pages")
    tables = PageTables(spark, f"{folder}/tables", NO_LIMITS)
    ingest_pages(
        pages_from_fetches(_fetches(spark, data_dir)), tables, f"{folder}/checkpoint"
    ).awaitTermination()
    return tables.read("pages").select(
        "url",
        "fetch_id",
        "headline",
        "category_count",
        "internal_links_count",
        "word_count",
    )


def stream_files_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all data files into a keyed store and return the stored attributes."""
    folder = create_scratch_folder(spark, "items")
    store = ItemStore(spark, folder)
    files = stream_table(spark, data_dir, "landing_files", FILES_SCHEMA)
    ingest_files(files, store, f"{folder}/checkpoint").awaitTermination()
    return store.attributes()


def stream_genre_daily_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily genre KPI after processing all plays."""
    kpi = GenreKpi(spark, create_scratch_folder(spark, "kpi"))
    plays = stream_table(spark, data_dir, "song_streams", PLAYS_SCHEMA)
    kpi.start(plays, read_table(spark, data_dir, "songs")).awaitTermination()
    return kpi.read()
