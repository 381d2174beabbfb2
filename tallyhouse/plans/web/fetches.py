"""HTTP fetch attempts: success checks, per-URL retry routing, and fetching of a crawl frontier."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import with_row_number
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.durable import TableSet
from tallyhouse.sources.http import WebClient

FETCHES_SCHEMA = "fetch_id bigint, url string, status_code int, html_content string, fetched_at timestamp_ntz"
FETCH_LOG_SCHEMA = "url string, status string"
ROUTES_SCHEMA = (
    "url string, route string, attempts bigint, failures bigint, last_status int"
)

MAX_FAILURES = 3
REQUESTS_PER_MINUTE = 60


def is_successful_fetch() -> Column:
    """Return whether the status code is below 400, or null if the attempt timed out."""
    return F.col("status_code") < 400


def failure_count() -> Column:
    return F.count("*") - F.count_if(is_successful_fetch())


def fetch_log(fetches: DataFrame) -> DataFrame:
    """Return one log row per successful attempt."""
    return fetches.where(is_successful_fetch()).select(
        "url", F.lit("fetched").alias("status")
    )


def routes(fetches: DataFrame, max_failures: int = MAX_FAILURES) -> DataFrame:
    """Assign each URL a ``route``: ``done`` after any success, ``dead`` after ``max_failures``, else ``retry``."""
    attempt_stats = fetches.groupBy("url").agg(
        F.count("*").alias("attempts"),
        failure_count().alias("failures"),
        F.max_by("status_code", F.struct("fetched_at", "fetch_id")).alias(
            "last_status"
        ),
    )
    route = (
        F.when(F.col("failures") < F.col("attempts"), "done")
        .when(F.col("failures") >= max_failures, "dead")
        .otherwise("retry")
    )
    return attempt_stats.select(
        "url", route.alias("route"), "attempts", "failures", "last_status"
    )


class Fetcher:
    """Fetches URLs and persists every attempt in ``folder``, so ``done`` and ``dead`` URLs are never refetched."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        client: WebClient,
        max_failures: int = MAX_FAILURES,
    ):
        self._record = TableSet(spark, folder, {"fetches": FETCHES_SCHEMA})
        self._client = client
        self._max_failures = max_failures

    def fetches(self) -> DataFrame:
        """Return all recorded fetch attempts."""
        return self._record.read("fetches")

    def fetch(self, frontier: DataFrame) -> DataFrame:
        """Fetch each ``url`` until it is ``done`` or ``dead``, and return its attempts.

        Failed URLs are requeued and retried after all other URLs.
        """
        requested_urls = checkpoint(frontier.select("url").distinct())
        for _ in range(self._max_failures):
            finished_urls = routes(self.fetches(), self._max_failures).where(
                F.col("route") != "retry"
            )
            queue = checkpoint(requested_urls.join(finished_urls, "url", "left_anti"))
            if queue.isEmpty():
                break
            last_id = self.fetches().agg(F.max("fetch_id")).first()[0] or 0
            self._record.append(
                {
                    "fetches": with_row_number(
                        self._client.fetch(queue), "fetch_id", first=last_id + 1
                    )
                }
            )
        return (
            self.fetches()
            .join(requested_urls, "url", "left_semi")
            .select(*self.fetches().columns)
        )
