"""Link extraction and link graph analysis for fetched pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.markup import extract_attribute_values
from tallyhouse.functions.urls import (
    host,
    in_domain,
    resolve_root_relative_url,
    without_query,
)
from tallyhouse.operators.graph import page_rank
from tallyhouse.plans.web.fetches import failure_count, is_successful_fetch
from tallyhouse.plans.web.site import Site


def _links_with_prefix(prefix: str) -> Column:
    hrefs = extract_attribute_values(F.col("html_content"), "a", "href")
    resolved = F.transform(
        hrefs, lambda href: resolve_root_relative_url(href, F.col("url"))
    )
    return F.filter(resolved, lambda link: link.startswith(prefix))


def _explode_links(fetches: DataFrame, links: Column) -> DataFrame:
    return fetches.where(is_successful_fetch()).select(
        "fetch_id",
        F.col("url").alias("src"),
        F.posexplode(links).alias("link_no", "dst"),
    )


def extract_absolute_links(fetches: DataFrame) -> DataFrame:
    """Extract the HTTP(S) links of each successful fetch, numbered in document order. Supports streaming input."""
    return _explode_links(fetches, _links_with_prefix("http"))


def extract_site_links(fetches: DataFrame, site: Site) -> DataFrame:
    """Like :func:`extract_absolute_links`, but limited to articles of ``site``, with query and fragment removed."""
    return _explode_links(
        fetches, F.transform(_links_with_prefix(site.prefix), without_query)
    )


def summarize_linked_hosts(fetches: DataFrame, domain: str) -> DataFrame:
    """Count the links and referring pages per linked ``host``, and flag whether it is ``in_domain``."""
    target_url = F.lower("dst")
    return (
        extract_absolute_links(fetches)
        .groupBy(
            host(target_url).alias("host"),
            in_domain(target_url, domain).alias("in_domain"),
        )
        .agg(
            F.count("*").alias("link_count"),
            F.count_distinct("src").alias("page_count"),
        )
    )


def build_link_graph(fetches: DataFrame, site: Site) -> DataFrame:
    """Return one edge per source and destination URL, with its ``link_count`` across all successful fetches."""
    return (
        extract_site_links(fetches, site)
        .groupBy("src", "dst")
        .agg(F.count("*").alias("link_count"))
    )


def compute_crawl_frontier(fetches: DataFrame, site: Site) -> DataFrame:
    """Return the linked URLs that have no successful fetch, with their referrer and failed attempt counts."""
    linked_urls = (
        build_link_graph(fetches, site)
        .groupBy(F.col("dst").alias("url"))
        .agg(F.count("*").alias("referrer_count"))
    )
    attempt_stats = fetches.groupBy("url").agg(
        failure_count().alias("failed_attempts"),
        F.count_if(is_successful_fetch()).alias("successes"),
    )
    return (
        linked_urls.join(attempt_stats, "url", "left")
        .fillna(0)
        .where(F.col("successes") == 0)
        .drop("successes")
    )


def compute_link_rank(
    fetches: DataFrame, site: Site, iterations: int = 20
) -> DataFrame:
    """Compute the PageRank of each fetched URL, for use as its recrawl priority."""
    pages = fetches.where(is_successful_fetch()).select(F.col("url").alias("node"))
    return page_rank(
        pages, extract_site_links(fetches, site), iterations
    ).withColumnRenamed("node", "url")
