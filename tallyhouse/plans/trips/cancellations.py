"""Trip cancellation metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import join_lookup

CANCELLED_STATUSES = ("cancelled_by_client", "cancelled_by_driver")


def filter_unbanned_trips(trips: DataFrame, users: DataFrame) -> DataFrame:
    """Return trips whose ``client_id`` and ``driver_id`` each match the ``user_id`` of a user who is not ``banned``."""
    unbanned_users = users.where(~F.col("banned").eqNullSafe(True))
    filtered_trips = trips
    for join_key in ("client_id", "driver_id"):
        filtered_trips = join_lookup(
            filtered_trips,
            unbanned_users.select(F.col("user_id").alias(join_key)),
            join_key,
            "left_semi",
            keys_from=trips,
        )
    return filtered_trips.select(*trips.columns)


def compute_daily_cancellation_rate(trips: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the fraction of trips between unbanned users cancelled by the client or driver, per ``request_day``."""
    return (
        filter_unbanned_trips(trips, users)
        .groupBy("request_day")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(F.col("status").isin(*CANCELLED_STATUSES)).alias("cancelled"),
        )
        .withColumn("cancellation_rate", F.col("cancelled") / F.col("trips"))
    )
