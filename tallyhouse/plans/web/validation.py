"""Validation of fetched pages to detect error pages, stubs and empty responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.markup import has_start_tag
from tallyhouse.functions.text import is_blank
from tallyhouse.plans.web.fetches import FETCHES_SCHEMA
from tallyhouse.plans.web.metadata import count_content_words
from tallyhouse.plans.web.site import WIKI_LAYOUT, PageLayout
from tallyhouse.scratch import materialize
from tallyhouse.sources.durable import KeyedTable

MIN_WORDS = 50


def add_validation_verdict(
    fetches: DataFrame, min_words: int = MIN_WORDS, layout: PageLayout = WIKI_LAYOUT
) -> DataFrame:
    """Add the first matching ``verdict``. Cheap checks run first, so most invalid pages are never parsed."""
    html = F.col("html_content")
    verdict = (
        F.when(~F.col("status_code").eqNullSafe(200), "bad_status")
        .when(is_blank(html), "empty")
        .when(
            ~(has_start_tag(html, "title") & has_start_tag(html, "body")),
            "missing_tags",
        )
        .when(count_content_words(html, layout) < min_words, "too_short")
        .otherwise("valid")
    )
    return fetches.withColumn("verdict", verdict)


def open_quarantine(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, folder, f"{FETCHES_SCHEMA}, verdict string", key=["fetch_id"]
    )


def validate_fetches(
    fetches: DataFrame,
    quarantine: KeyedTable,
    min_words: int = MIN_WORDS,
    layout: PageLayout = WIKI_LAYOUT,
) -> DataFrame:
    """Upsert invalid fetches, including their bodies, into ``quarantine`` and return the verdict for every fetch."""
    is_invalid = F.col("verdict") != "valid"
    body_if_invalid = F.when(is_invalid, F.col("html_content"))
    validated = materialize(
        add_validation_verdict(fetches, min_words, layout).withColumn(
            "html_content", body_if_invalid
        )
    )
    quarantine.upsert(validated.where(is_invalid), unique_keys=True)
    return validated.select("fetch_id", "url", "verdict")
