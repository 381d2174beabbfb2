"""Page metadata extraction: headline, categories, link count and word count.

A *page* is a row with ``url``, ``fetch_id``, ``html``, ``file_size_bytes`` and ``last_modified``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.markup import (
    extract_attribute_values,
    extract_element_by_id,
    elements,
    extract_text,
)
from tallyhouse.functions.text import null_to_empty, strip, word_count
from tallyhouse.operators.groups import first_per_key, last_per_key
from tallyhouse.plans.web.fetches import is_successful_fetch
from tallyhouse.plans.web.site import WIKI_LAYOUT, PageLayout
from tallyhouse.sources.folders import Folder

_VERSION_ORDER = ["last_modified", "fetch_id"]
VERSION_KEY = ["url", *_VERSION_ORDER]


def pages_from_fetches(fetches: DataFrame) -> DataFrame:
    """Return one page per successful fetch, treating a null body as an empty page."""
    html = null_to_empty(F.col("html_content"))
    return fetches.where(is_successful_fetch()).select(
        "url",
        "fetch_id",
        html.alias("html"),
        F.octet_length(html).cast("bigint").alias("file_size_bytes"),
        F.col("fetched_at").alias("last_modified"),
    )


def read_saved_pages(folder: Folder) -> DataFrame:
    """Read one page per ``.html`` file, using the file name as its URL.

    ``html`` is null if the file is unreadable or not valid UTF-8.
    """
    files = folder.where(F.col("object_key").endswith(".html")).texts()
    return files.select(
        F.col("object_key").alias("url"),
        F.lit(None).cast("bigint").alias("fetch_id"),
        F.try_validate_utf8("file_text").alias("html"),
        F.col("size_bytes").alias("file_size_bytes"),
        "last_modified",
    )


def count_content_words(html: Column, layout: PageLayout) -> Column:
    """Count the words in the article text."""
    return word_count(
        extract_text(extract_element_by_id(html, "div", layout.content_id))
    )


def page_metadata(pages: DataFrame, layout: PageLayout = WIKI_LAYOUT) -> DataFrame:
    """Replace each page's HTML with its parsed metadata. Unused columns are pruned and never computed.

    ``categories`` is null if a page has so many unclosed category links that their text is too large to hold.
    """
    html = F.col("html")
    links = elements(extract_element_by_id(html, "div", layout.categories_id), "a")
    category_links = F.filter(
        links, lambda _, index: index > 0
    )  # The first link is the section caption.
    internal_links = F.filter(
        extract_attribute_values(html, "a", "href"),
        lambda href: href.startswith(layout.article_path),
    )
    return pages.withColumns(
        {
            "headline": strip(
                extract_text(extract_element_by_id(html, "h1", layout.headline_id))
            ),
            "categories": F.transform(
                category_links, lambda link: strip(extract_text(link))
            ),
            "internal_links_count": F.array_size(internal_links),
            "word_count": count_content_words(html, layout),
        }
    ).select(
        *("url", "fetch_id", "headline", "categories"),
        F.array_size("categories").alias("category_count"),
        *("internal_links_count", "word_count", "file_size_bytes", "last_modified"),
    )


def latest_versions(metadata: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each URL, projected to the version key and ``columns`` if any are given.

    This shuffles the input, so use it on metadata or version keys rather than HTML.
    """
    projected = (
        metadata.select("url", *_VERSION_ORDER, *columns) if columns else metadata
    )
    return last_per_key(projected, ["url"], _VERSION_ORDER)


def first_versions(metadata: DataFrame) -> DataFrame:
    """Return the earliest version of each URL."""
    return first_per_key(metadata, ["url"], _VERSION_ORDER)


def extract_category_links(metadata: DataFrame) -> DataFrame:
    """Return the distinct categories of each URL's latest version, with their number of ``mentions`` on the page."""
    mentions = latest_versions(metadata, "categories").select(
        "url", F.explode("categories").alias("category_name")
    )
    return mentions.groupBy("url", "category_name").agg(
        F.count("*").cast("int").alias("mentions")
    )


def build_category_report(metadata: DataFrame) -> DataFrame:
    """Aggregate page, word and internal link counts per category, using the latest version of each page."""
    return (
        latest_versions(metadata, "categories", "word_count", "internal_links_count")
        .withColumn("category_name", F.explode(F.array_distinct("categories")))
        .groupBy("category_name")
        .agg(
            F.count("*").alias("page_count"),
            F.sum("word_count").alias("total_words"),
            F.avg("internal_links_count").alias("avg_internal_links"),
        )
    )
