"""Circuit breaker for the crawler: detects periods when recent failures reach the threshold for pausing fetches."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.aggregates import sum_if
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.operators.ordering import running_totals
from tallyhouse.plans.web.fetches import MAX_FAILURES, failure_count
from tallyhouse.scratch import checkpoint, materialize
from tallyhouse.sources.durable import TableSet
from tallyhouse.streaming.runner import for_each_batch

WINDOW_SECONDS = 60

_TRAFFIC_SCHEMA = "instant timestamp_ntz, requests bigint, failures bigint"
_PERIODS_SCHEMA = "opened_at timestamp_ntz, closed_at timestamp_ntz, peak_failures bigint, requests bigint"


def find_open_periods(
    traffic: DataFrame, min_failures: int, window: timedelta, since: Column
) -> DataFrame:
    """Return contiguous periods from ``since`` on with at least ``min_failures`` failures in the trailing ``window``.

    The failure count increments at each failure and decrements one window later, so it can be computed as a running
    sum over timestamps without a range join. The breaker must be closed immediately before ``since``.
    """
    instant = F.col("instant")
    failures = F.col("failures")
    recent_failures = F.col("recent")
    expirations = traffic.where(failures > 0).select(
        instant + F.lit(window), F.lit(0), -failures
    )
    deltas = (
        traffic.union(expirations)
        .groupBy("instant")
        .sum("requests", "failures")
        .toDF(*traffic.columns)
    )
    running_counts = running_totals(deltas, ["instant"], {"recent": failures})

    is_open = recent_failures >= min_failures
    was_open = recent_failures - failures >= min_failures
    period_rows = checkpoint(running_counts).where(
        (instant >= since) & (is_open | was_open)
    )
    with_period_ids = running_totals(
        period_rows, ["instant"], {"period": (is_open & ~was_open).cast("int")}
    )
    periods = with_period_ids.groupBy("period").agg(
        F.min(instant).alias("opened_at"),
        F.max(instant).alias("closed_at"),
        F.max(recent_failures).alias("peak_failures"),
        sum_if(is_open, F.col("requests")).alias("requests"),
    )
    return periods.drop("period")


class CircuitBreaker:
    """Maintains a table of open periods in ``folder``, handling out-of-order and arbitrarily late fetch results.

    Each micro-batch is appended to a log of counts per timestamp. Periods are then recomputed, starting from the
    first one that the batch's earliest row can affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_failures: int = MAX_FAILURES,
        window_seconds: float = WINDOW_SECONDS,
    ):
        if min_failures < 1 or window_seconds <= 0:
            raise ValueError("min_failures and window_seconds must be positive")
        self.folder = folder
        self._min_failures = min_failures
        self._window = timedelta(seconds=window_seconds)
        self._log = TableSet(spark, f"{folder}/log", {"traffic": _TRAFFIC_SCHEMA})
        self._results = TableSet(
            spark, f"{folder}/results", {"periods": _PERIODS_SCHEMA}
        )

    def start(
        self, fetches: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        results = fetches.select("fetched_at", "status_code")
        return for_each_batch(
            results, self.apply, f"{self.folder}/checkpoint", trigger_interval
        )

    def apply(self, fetches: DataFrame, label: str | None = None) -> None:
        """Process one micro-batch. Each of the two writes is skipped if already committed under ``label``."""
        by_timestamp = fetches.groupBy(F.col("fetched_at").alias("instant"))
        traffic = materialize(
            by_timestamp.agg(
                F.count("*").alias("requests"), failure_count().alias("failures")
            )
        )
        (earliest,) = traffic.agg(F.min("instant")).first()
        if earliest is None:
            return
        self._log.append({"traffic": traffic}, label)

        is_affected = F.col("closed_at") >= timestamp_ntz_literal(earliest)
        (first_opened_at,) = (
            self.read().where(is_affected).agg(F.min("opened_at")).first()
        )
        since = timestamp_ntz_literal(min(earliest, first_opened_at or earliest))
        recent_traffic = self._log.read("traffic").where(
            F.col("instant") >= since - F.lit(self._window)
        )
        periods = find_open_periods(
            recent_traffic, self._min_failures, self._window, since
        )
        self._results.replace(
            {"periods": self.read().where(~is_affected).unionByName(periods)}, label
        )

    def read(self) -> DataFrame:
        """Return each period's ``opened_at``, ``closed_at``, ``peak_failures`` and ``requests`` made while open."""
        return self._results.read("periods")
