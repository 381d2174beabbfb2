"""Sketch-based approximate metrics for dashboards, where exact metrics would shuffle every play."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_day
from tallyhouse.operators.cleaning import fill_null_strings
from tallyhouse.operators.skew import join_lookup

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quartile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def _distinct_estimate(column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS))


def estimate_genre_reach(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute exact play counts and approximate distinct listener and track counts per genre and month."""
    listing_counts = (
        fill_null_strings(songs)
        .groupBy("track_id", "track_genre")
        .agg(F.count("*").alias("listings"))
    )
    return (
        join_lookup(plays, listing_counts, "track_id")
        .groupBy(
            "track_genre",
            F.trunc(to_day(F.col("listen_time")), "month").alias("listen_month"),
        )
        .agg(
            F.sum("listings").alias("total_streams"),
            _distinct_estimate("user_id").alias("listeners_estimate"),
            _distinct_estimate("track_id").alias("tracks_estimate"),
        )
    )


def estimate_listen_quartiles(plays: DataFrame) -> DataFrame:
    """Compute the exact count, min and max and the approximate quartiles of ``listen_ms`` per day."""
    quartiles = F.percentile_approx("listen_ms", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        plays.where(F.col("listen_ms").isNotNull())
        .groupBy(to_day(F.col("listen_time")).alias("listen_date"))
        .agg(
            F.count("*").alias("play_count"),
            F.min("listen_ms").alias("min_ms"),
            quartiles[0].alias("p25_ms"),
            quartiles[1].alias("p50_ms"),
            quartiles[2].alias("p75_ms"),
            F.max("listen_ms").alias("max_ms"),
        )
    )
