"""Crawler stages that each consume a stream of fetch results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import minute_start
from tallyhouse.plans.web.fetches import (
    FETCH_LOG_SCHEMA,
    MAX_FAILURES,
    REQUESTS_PER_MINUTE,
    ROUTES_SCHEMA,
    failure_count,
    fetch_log,
    routes,
)
from tallyhouse.plans.web.links import extract_site_links
from tallyhouse.plans.web.site import Site
from tallyhouse.sources.durable import KeyedTable, TableSet
from tallyhouse.streaming.runner import append_to_parquet, commit_changes


class LinkStream:
    """Extracts links from incoming pages, filters them to the site and normalizes them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, fetches: DataFrame, site: Site, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return append_to_parquet(
            extract_site_links(fetches, site),
            f"{self.folder}/links",
            f"{self.folder}/checkpoint",
            trigger_interval,
        )

    def read(self) -> DataFrame:
        schema = "fetch_id bigint, src string, link_no int, dst string"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/links")


class FetchQueue:
    """Enqueues each discovered URL exactly once. Seen URLs are tracked in streaming state that never expires."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._queue = TableSet(
            spark, f"{folder}/queue", {"urls": "url string, found_in bigint"}
        )

    def start(
        self, fetches: DataFrame, site: Site, trigger_interval: str | None = None
    ) -> StreamingQuery:
        # Deduplicate with an aggregation to avoid skew: it combines links before the shuffle, while dropDuplicates
        # would send every link to a popular page to one task. current_timestamp() is fixed per micro-batch, even
        # on replay, so a URL is new if its first-seen and last-seen timestamps are equal.
        discovered_urls = (
            extract_site_links(fetches, site)
            .where(F.col("dst") != site.start_url)
            .select(
                F.col("dst").alias("url"),
                "fetch_id",
                F.current_timestamp().alias("batch_time"),
            )
            .groupBy("url")
            .agg(
                F.min("fetch_id").alias("found_in"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
        )
        return commit_changes(
            discovered_urls,
            self._enqueue,
            self._queue.commits,
            f"{self.folder}/checkpoint",
            trigger_interval,
        )

    def _enqueue(self, discovered_urls: DataFrame, label: str) -> None:
        self._queue.append({"urls": discovered_urls.where("is_new")}, label)

    def read(self) -> DataFrame:
        """Return each queued ``url`` with the ID of a fetch that discovered it (``found_in``)."""
        return self._queue.read("urls")


class FetchRouter:
    """Routes URLs to done, retry and dead-letter tables, and logs every successful fetch.

    All three are filtered views of one keyed table, so each URL is in exactly one of them at any time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._routes = KeyedTable(spark, f"{folder}/routes", ROUTES_SCHEMA, key=["url"])

    def start(
        self,
        fetches: DataFrame,
        max_failures: int = MAX_FAILURES,
        trigger_interval: str | None = None,
    ) -> list[StreamingQuery]:
        routed_urls = routes(fetches, max_failures)
        checkpoint_root = f"{self.folder}/checkpoint"
        return [
            commit_changes(
                routed_urls,
                self._reroute,
                self._routes.commits,
                f"{checkpoint_root}/routes",
                trigger_interval,
            ),
            append_to_parquet(
                fetch_log(fetches),
                f"{self.folder}/log",
                f"{checkpoint_root}/log",
                trigger_interval,
            ),
        ]

    def _reroute(self, updates: DataFrame, label: str) -> None:
        self._routes.upsert(updates, label, unique_keys=True)

    def read(self) -> DataFrame:
        return self._routes.read()

    def done(self) -> DataFrame:
        return self.read().where(F.col("route") == "done")

    def retry(self) -> DataFrame:
        return self.read().where(F.col("route") == "retry")

    def dead_letters(self) -> DataFrame:
        return self.read().where(F.col("route") == "dead")

    def fetch_log(self) -> DataFrame:
        return self.spark.read.schema(FETCH_LOG_SCHEMA).parquet(f"{self.folder}/log")


class FetchRate:
    """Counts requests and failures per clock minute and flags minutes that exceed the rate limit."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        schema = "minute_start timestamp_ntz, requests bigint, failures bigint, failure_rate double, over_limit boolean"
        self._minutes = KeyedTable(
            spark, f"{folder}/minutes", schema, key=["minute_start"]
        )

    def start(
        self,
        fetches: DataFrame,
        limit: int = REQUESTS_PER_MINUTE,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        minute_stats = (
            fetches.groupBy(minute_start(F.col("fetched_at")).alias("minute_start"))
            .agg(F.count("*").alias("requests"), failure_count().alias("failures"))
            .withColumn("failure_rate", F.col("failures") / F.col("requests"))
            .withColumn("over_limit", F.col("requests") > limit)
        )
        return commit_changes(
            minute_stats,
            self._update,
            self._minutes.commits,
            f"{self.folder}/checkpoint",
            trigger_interval,
        )

    def _update(self, updates: DataFrame, label: str) -> None:
        self._minutes.upsert(updates, label, unique_keys=True)

    def read(self) -> DataFrame:
        return self._minutes.read()
