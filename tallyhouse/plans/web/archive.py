"""An archive of fetched HTML, keyed by a file name derived from the URL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import null_to_empty
from tallyhouse.functions.urls import archive_name
from tallyhouse.plans.web.fetches import is_successful_fetch
from tallyhouse.session import run_concurrently
from tallyhouse.sources.durable import KeyedTable

_WRITES_SCHEMA = "file_name string, url string, fetch_id bigint"
_PAGES_SCHEMA = f"{_WRITES_SCHEMA}, size_bytes bigint, fetched_at timestamp_ntz, html_content string"


class Archive:
    """A page archive in ``folder``, stored as a table to avoid creating billions of small files.

    Every write is recorded alongside the latest pages, so file name collisions are detected even across loads.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.pages = KeyedTable(
            spark,
            f"{folder}/pages",
            _PAGES_SCHEMA,
            key=["file_name"],
            version=["fetched_at", "fetch_id"],
        )
        self._writes = KeyedTable(
            spark, f"{folder}/writes", _WRITES_SCHEMA, key=["url", "fetch_id"]
        )

    def store(self, fetches: DataFrame, label: str | None = None) -> None:
        """Upsert the latest successful fetch for each file name. This operation is idempotent."""
        page_records = fetches.where(is_successful_fetch()).withColumns(
            {
                "file_name": archive_name(F.col("url")),
                "size_bytes": F.octet_length(null_to_empty(F.col("html_content"))),
            }
        )
        run_concurrently(
            fetches.sparkSession,
            [
                lambda: self.pages.upsert(page_records, label),
                lambda: self._writes.upsert(page_records, label),
            ],
        )

    def read(self) -> DataFrame:
        """Return each page with its file name's ``write_count`` and ``url_count``; multiple URLs mean a collision."""
        writes_by_file = self._writes.read().groupBy("file_name")
        counts = writes_by_file.agg(
            F.count("*").alias("write_count"),
            F.count_distinct("url").alias("url_count"),
        )
        return (
            self.pages.read()
            .join(counts, "file_name", "left")
            .select(
                "file_name",
                "url",
                "fetch_id",
                "size_bytes",
                *counts.columns[1:],
                "fetched_at",
                "html_content",
            )
        )
