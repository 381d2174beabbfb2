"""Cleaning and feature derivation for songs and listeners, and enrichment of plays with both."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import elapsed_days, to_time
from tallyhouse.functions.numbers import Bands, clip, percent
from tallyhouse.functions.text import item_count
from tallyhouse.operators.cleaning import fill_null_strings, impute_median
from tallyhouse.operators.skew import is_broadcastable, join_lookup

# Durations and ages outside these ranges are treated as errors and clipped to the nearest bound.
DURATION_RANGE_MS = (30_000, 600_000)
AGE_RANGE = (13, 100)

# Bands include only their upper bound, so popularity 0 has no category and age 18 is "Under 18".
POPULARITY_CATEGORIES = Bands(
    [0, 25, 50, 75, 100], ["Low", "Medium", "High", "Very High"]
)
AGE_GROUPS = Bands(
    [0, 18, 25, 35, 50, 100], ["Under 18", "18-24", "25-34", "35-49", "50+"]
)

COMPLETE_ABOVE_PERCENT = 85


class MusicTables(NamedTuple):
    """Plays with the cleaned songs and listeners that they refer to."""

    plays: DataFrame
    songs: DataFrame
    listeners: DataFrame


def clean_songs(songs: DataFrame, value_counts: DataFrame | None = None) -> DataFrame:
    """Impute missing numbers with the column median and missing strings with ``unknown``, then clip the duration.

    A median is computed for every numeric column, so select the ones you need first. ``value_counts`` is passed to
    :func:`impute_median`.
    """
    imputed_df = fill_null_strings(impute_median(songs, tallied=value_counts))
    return imputed_df.withColumn(
        "duration_ms", clip(F.col("duration_ms"), *DURATION_RANGE_MS)
    )


def with_song_features(songs: DataFrame) -> DataFrame:
    """Add ``duration_min``, ``popularity_category`` and ``artist_count`` to cleaned songs."""
    return songs.withColumns(
        {
            "duration_min": F.col("duration_ms") / 60_000,
            "popularity_category": POPULARITY_CATEGORIES.label(F.col("popularity")),
            "artist_count": item_count(F.col("artists")),
        }
    )


def _parse_created_at() -> Column:
    return to_time(F.col("created_at"), allow_day=True)


def clean_listeners(listeners: DataFrame) -> DataFrame:
    """Clip ages, upper-case countries, parse ``created_at`` and add ``age_group``. Nothing is imputed."""
    cleaned_df = listeners.withColumns(
        {
            "user_age": clip(F.col("user_age"), *AGE_RANGE),
            "user_country": F.upper("user_country"),
            "created_at": _parse_created_at(),
        }
    )
    return cleaned_df.withColumn("age_group", AGE_GROUPS.label(F.col("user_age")))


def with_account_age(listeners: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``account_age_days`` to cleaned listeners. ``as_of`` is an argument so that reruns are deterministic."""
    return listeners.withColumn(
        "account_age_days", elapsed_days(F.col("created_at"), as_of)
    )


def count_unreadable_creation_times(listeners: DataFrame) -> int:
    """Count the raw ``created_at`` values that fail to parse and become null during cleaning."""
    return listeners.where(
        F.col("created_at").isNotNull() & _parse_created_at().isNull()
    ).count()


def with_listen_metrics(plays: DataFrame) -> DataFrame:
    """Add ``listen_percentage`` and the ``complete_listen`` flag, which is false when the percentage is null."""
    listen_percentage = clip(
        percent(F.col("listen_ms"), F.col("duration_ms")), high=100.0
    )
    return plays.withColumn("listen_percentage", listen_percentage).withColumn(
        "complete_listen",
        F.coalesce(F.col("listen_percentage") > COMPLETE_ABOVE_PERCENT, F.lit(False)),
    )


def enrich_plays(music: MusicTables) -> DataFrame:
    """Left join plays to songs and listeners. Duplicate lookup keys fan out, and unmatched plays get nulls."""
    play_columns = [
        name for name in music.plays.columns if name not in ("user_id", "track_id")
    ]
    song_columns = ["artists", "track_name", "track_genre", "popularity", "duration_ms"]
    listener_columns = ["user_name", "user_age", "user_country"]
    lookups = {
        "track_id": music.songs.select("track_id", *song_columns),
        "user_id": music.listeners.select("user_id", *listener_columns),
    }
    # Columns added by the first join are shuffled in the second, so join the narrower listeners table first,
    # unless it can be broadcast, and derive the labels last.
    join_keys = (
        ["track_id", "user_id"]
        if is_broadcastable(lookups["user_id"])
        else ["user_id", "track_id"]
    )
    plays = music.plays
    for key in join_keys:
        plays = join_lookup(plays, lookups[key], key, "left", keys_from=music.plays)
    enriched_df = with_song_features(plays).withColumn(
        "age_group", AGE_GROUPS.label(F.col("user_age"))
    )
    return with_listen_metrics(
        enriched_df.select(
            "user_id",
            "track_id",
            *play_columns,
            *song_columns,
            "popularity_category",
            *listener_columns,
            "age_group",
        )
    )
