"""Crawl jobs that read the ``page_fetches`` table of a data folder and write to fresh scratch folders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.operators.constraints import audit_constraints
from tallyhouse.operators.parallelism import ensure_min_partitions
from tallyhouse.plans.web import links, metadata
from tallyhouse.plans.web.archive import Archive
from tallyhouse.plans.web.crawl import Crawl, RecordedPages
from tallyhouse.plans.web.fetches import fetch_log, routes
from tallyhouse.plans.web.page_tables import NO_LIMITS, RULES, PageTables, load_metadata
from tallyhouse.plans.web.site import EXAMPLE_WIKI, Site
from tallyhouse.plans.web.validation import MIN_WORDS, open_quarantine, validate_fetches
from tallyhouse.scratch import create_scratch_folder
from tallyhouse.sources.tables import read_table

FIRST_LOAD_AT = datetime(2024, 2, 2)


def _fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "page_fetches"))


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return metadata.pages_from_fetches(_fetches(spark, data_dir))


def successful_fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one log row per successful fetch."""
    return fetch_log(read_table(spark, data_dir, "page_fetches"))


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute links of each fetched page, numbered in document order."""
    return links.extract_absolute_links(_fetches(spark, data_dir))


def linked_hosts(
    spark: SparkSession, data_dir: str, domain: str = "wiki.example"
) -> DataFrame:
    """Return the linked hosts and whether each belongs to the wiki's domain."""
    return links.summarize_linked_hosts(_fetches(spark, data_dir), domain)


def link_graph_edges(
    spark: SparkSession, data_dir: str, site: Site = EXAMPLE_WIKI
) -> DataFrame:
    """Return the edges of the link graph between the site's articles."""
    return links.build_link_graph(_fetches(spark, data_dir), site)


def crawl_frontier(
    spark: SparkSession, data_dir: str, site: Site = EXAMPLE_WIKI
) -> DataFrame:
    """Return the linked URLs that have not been fetched successfully yet."""
    return links.compute_crawl_frontier(_fetches(spark, data_dir), site)


def page_link_rank(
    spark: SparkSession, data_dir: str, site: Site = EXAMPLE_WIKI
) -> DataFrame:
    """Return the degrees and PageRank of each fetched page."""
    return links.compute_link_rank(_fetches(spark, data_dir), site)


def crawl_from_seed(
    spark: SparkSession, data_dir: str, site: Site = EXAMPLE_WIKI
) -> DataFrame:
    """Return every URL reachable from the seed URL, with its crawl depth and outcome."""
    return Crawl(spark, create_scratch_folder(spark, "crawl")).run(
        RecordedPages(_fetches(spark, data_dir), site)
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the HTML archive and return its entries, showing file name collisions between URLs."""
    archive = Archive(spark, create_scratch_folder(spark, "archive"))
    archive.store(read_table(spark, data_dir, "page_fetches"))
    return archive.read().drop("fetched_at", "html_content")


def fetched_page_validation(
    spark: SparkSession, data_dir: str, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return the validation verdict for each fetch and quarantine the invalid ones."""
    quarantine = open_quarantine(spark, create_scratch_folder(spark, "quarantine"))
    return validate_fetches(_fetches(spark, data_dir), quarantine, min_words)


def page_category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct page-category pairs."""
    return metadata.extract_category_links(
        metadata.page_metadata(_read_pages(spark, data_dir))
    )


def category_content_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page, word and internal link counts per category."""
    return metadata.build_category_report(
        metadata.page_metadata(_read_pages(spark, data_dir))
    )


def page_metadata_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the page and category tables, and return the metadata of every page."""
    return load_metadata(
        _read_pages(spark, data_dir), create_scratch_folder(spark, "pages")
    ).drop("fetch_id")


def page_tables_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key and length violations in the fetched pages, and any violations left in the tables after loading."""
    pages = _read_pages(spark, data_dir)
    tables = PageTables(spark, create_scratch_folder(spark, "pages"))
    tables.load(pages)
    return tables.audit_arrivals(pages).union(
        audit_constraints(tables.related_tables(), RULES)
    )


def category_incremental_ids(
    spark: SparkSession, data_dir: str, first_load_at: datetime = FIRST_LOAD_AT
) -> DataFrame:
    """Return the category table after an initial load at ``first_load_at`` and an incremental load of all fetches."""
    pages = _read_pages(spark, data_dir)
    tables = PageTables(spark, create_scratch_folder(spark, "pages"), NO_LIMITS)
    tables.load(
        pages.where(F.col("last_modified") < timestamp_ntz_literal(first_load_at))
    )
    tables.load(pages)
    return tables.category_sizes().select(
        "category_name", "category_id", "first_load", "page_count"
    )


def page_cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each category's links before and after deleting the pages whose latest fetch was a 404."""
    not_found_urls = routes(read_table(spark, data_dir, "page_fetches")).where(
        F.col("last_status") == 404
    )
    tables = PageTables(spark, create_scratch_folder(spark, "pages"), NO_LIMITS)
    tables.load(_read_pages(spark, data_dir))
    before = tables.category_sizes().select(
        "category_name", F.col("page_count").alias("links_before")
    )
    tables.delete_pages(not_found_urls)
    after = tables.category_sizes().select(
        "category_name", F.col("page_count").alias("links_after")
    )
    return before.join(after, "category_name")
