"""Listening statistics per track, genre, listener and country.

A play counts once for every combination of matching song and listener rows. To limit join fan-out, duplicate
lookup rows are aggregated first and the play stores their count as its ``weight``.

The songs join also flags one row per (track, user) pair. Summing these flags gives listeners per track and tracks
per listener without shuffling the pairs again. After that join, filter only by track or user to keep the flags valid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import most_frequent, total, sum_if, weighted_mean
from tallyhouse.operators.ordering import top_rows
from tallyhouse.operators.skew import FIRST_OF_PAIR, HotKeys, find_hot_keys, join_lookup
from tallyhouse.plans.music.cleaning import AGE_GROUPS, MusicTables, with_listen_metrics


def join_plays_with_songs(
    music: MusicTables, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add genre, listen metrics and popularity (if present) to plays, weighted by matching song rows only.

    ``listen_time`` is dropped because no statistic uses it. ``hot_keys`` is passed to :func:`join_lookup`.
    """
    popularity_aggs = (
        [F.avg("popularity").alias("popularity")]
        if "popularity" in music.songs.columns
        else []
    )
    grouped_songs = music.songs.groupBy("track_id", "track_genre", "duration_ms")
    song_lookup = grouped_songs.agg(F.count("*").alias("weight"), *popularity_aggs)
    plays = join_lookup(
        music.plays.drop("listen_time"),
        song_lookup,
        "track_id",
        "left",
        paired_with="user_id",
        hot=hot_keys,
    )
    return with_listen_metrics(plays.fillna(1, ["weight"]))


def weighted_plays(music: MusicTables) -> DataFrame:
    """Extend :func:`join_plays_with_songs` with country and age group, also weighting by matching listener rows."""
    listener_lookup = music.listeners.groupBy(
        "user_id", "user_country", "age_group"
    ).agg(F.count("*").alias("accounts"))
    hot_keys = find_hot_keys(
        music.plays, "user_id", "track_id", ("track_id", "user_id")
    )
    # Join songs last so plays stay partitioned by track and can be aggregated before the next shuffle.
    plays_with_listeners = join_lookup(
        music.plays.drop("listen_time"),
        listener_lookup,
        "user_id",
        "left",
        hot=hot_keys,
    )
    plays = join_plays_with_songs(music._replace(plays=plays_with_listeners), hot_keys)
    return plays.withColumn(
        "weight", F.col("weight") * F.coalesce("accounts", F.lit(1))
    ).drop("accounts")


def _listen_metrics() -> list[Column]:
    weight = F.col("weight")
    return [
        weighted_mean(F.col("listen_percentage"), weight).alias(
            "avg_listen_percentage"
        ),
        weighted_mean(F.col("complete_listen"), weight).alias("complete_listen_rate"),
    ]


def additive_listen_aggregates() -> list[Column]:
    """Return additive aggregates over weighted plays that can be rolled up to a coarser grain."""
    weight = F.col("weight")
    listen_percentage = F.col("listen_percentage")
    return [
        F.sum(weight).alias("plays"),
        sum_if(F.col("track_id").isNotNull(), weight).alias("streams"),
        sum_if(listen_percentage.isNotNull(), weight).alias("measured"),
        F.sum(listen_percentage * weight).alias("heard"),
        sum_if(F.col("complete_listen"), weight).alias("completed"),
    ]


def _track_metrics() -> list[Column]:
    """Derive a track's play count, listen metrics and engagement score from :func:`additive_listen_aggregates`."""
    avg_listen_percentage = F.try_divide("heard", "measured")
    completion_rate = F.col("completed") / F.col("plays")
    return [
        F.col("streams").alias("stream_count"),
        avg_listen_percentage.alias("avg_listen_percentage"),
        completion_rate.alias("complete_listen_rate"),
        (avg_listen_percentage * completion_rate * F.log1p("streams")).alias(
            "engagement_score"
        ),
    ]


def compute_track_stats(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Aggregate weighted plays into play count, reach, completion and engagement metrics per track.

    Played tracks missing from ``songs`` are included. A track's plays with a null user count as one listener.
    """
    # Both collected sets stay small: one holds countries, the other the users of the few pairs with a null flag.
    unflagged_users = F.collect_set(
        F.when(F.col(FIRST_OF_PAIR).isNull(), F.struct("user_id"))
    )
    plays_by_track = plays.where(F.col("track_id").isNotNull()).groupBy("track_id")
    track_metrics = plays_by_track.agg(
        (F.count_if(FIRST_OF_PAIR) + F.size(unflagged_users)).alias("unique_listeners"),
        F.size(F.collect_set("user_country")).cast("bigint").alias("countries_reached"),
        *additive_listen_aggregates(),
    ).select("*", *_track_metrics())
    track_metadata = songs.groupBy("track_id").agg(
        F.min("track_name").alias("track_name"),
        F.min("artists").alias("artists"),
        F.min("track_genre").alias("genre"),
    )
    return track_metadata.join(track_metrics, "track_id", "right").select(
        *track_metadata.columns,
        *(
            "stream_count",
            "unique_listeners",
            "avg_listen_percentage",
            "complete_listen_rate",
        ),
        *("countries_reached", "engagement_score"),
    )


def get_top_tracks(plays: DataFrame, songs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the tracks with the highest engagement score, with their rank in ``place``.

    The score needs only sums over the weighted plays, so listeners and countries are counted for the top tracks only.
    """
    sort_order = [F.desc("engagement_score"), "track_id"]
    track_totals = (
        plays.where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(*additive_listen_aggregates())
    )
    top_track_ids = [
        row.track_id
        for row in track_totals.select("track_id", *_track_metrics())
        .orderBy(*sort_order)
        .take(limit)
    ]
    is_top_track = F.col("track_id").isin(top_track_ids)
    return top_rows(
        compute_track_stats(plays.where(is_top_track), songs.where(is_top_track)),
        sort_order,
        limit,
        "place",
    )


def compute_genre_stats(plays: DataFrame) -> DataFrame:
    """Aggregate weighted plays into play, track and listener counts, mean popularity and completion per genre."""
    return (
        plays.where(F.col("track_genre").isNotNull())
        .groupBy("track_genre")
        .agg(
            F.sum("weight").alias("total_streams"),
            F.count_distinct("track_id").alias("unique_tracks"),
            F.count_distinct("user_id").alias("unique_listeners"),
            weighted_mean(F.col("popularity"), F.col("weight")).alias("avg_popularity"),
            *_listen_metrics(),
        )
    )


def _aggregate_listening_stats(
    plays: DataFrame, key: str, distinct_col: str, flag_col: str | None = None
) -> DataFrame:
    """Compute streams, listen metrics, genre count, top genre and ``distinct_col`` cardinality per non-null ``key``.

    Plays are aggregated by key and genre in a single pass. A distinct value is counted where ``flag_col`` is true.
    If the flag is null or not given, the value gets its own group, which contributes nothing to the sums.
    """
    is_first = F.col(flag_col) if flag_col else F.lit(None).cast("boolean")
    is_genre_row = F.col("per_genre")
    expanded_plays = (
        plays.where(F.col(key).isNotNull())
        .withColumn(
            "per_genre",
            F.explode(
                F.when(is_first.isNull(), F.lit([True, False])).otherwise(F.lit([True]))
            ),
        )
        .withColumns(
            {
                name: F.when(is_genre_row, F.col(name))
                for name in ("track_genre", "weight")
            }
        )
        .withColumn("counted", F.when(~is_genre_row, F.col(distinct_col)))
    )
    partial_aggregates = expanded_plays.groupBy(key, "track_genre", "counted").agg(
        F.count_if(is_first & F.col(distinct_col).isNotNull()).alias("marked"),
        *additive_listen_aggregates(),
    )
    return partial_aggregates.groupBy(key).agg(
        total("streams").alias("streams"),
        (total("marked") + F.count("counted")).alias("distinct_count"),
        F.count("track_genre").alias("unique_genres"),
        F.try_divide(F.sum("heard"), F.sum("measured")).alias("avg_listen_percentage"),
        (F.sum("completed") / F.sum("plays")).alias("complete_listen_rate"),
        most_frequent(F.col("track_genre"), F.col("plays")).alias("top_genre"),
    )


def compute_listener_stats(
    plays: DataFrame, listeners: DataFrame, weighted_by_user: bool = False
) -> DataFrame:
    """Compute play count, diversity, completion metrics and favourite genre for each user with at least one play.

    ``plays`` comes from :func:`join_plays_with_songs` or, if ``weighted_by_user``, from :func:`weighted_plays`.
    """
    profiles = listeners.groupBy("user_id").agg(
        F.min("user_name").alias("user_name"),
        F.min("user_age").alias("age"),
        F.min("user_country").alias("country"),
        F.count("*").alias("accounts"),
    )
    # Duplicate listener rows scale all of a user's plays equally, so they can be joined after aggregation.
    user_stats = _aggregate_listening_stats(
        plays, "user_id", "track_id", FIRST_OF_PAIR
    ).join(profiles, "user_id", "left")
    stream_count = F.col("streams") * (
        1 if weighted_by_user else F.coalesce("accounts", F.lit(1))
    )
    return user_stats.select(
        "user_id",
        "user_name",
        "age",
        AGE_GROUPS.label(F.col("age")).alias("age_group"),
        "country",
        stream_count.alias("stream_count"),
        F.col("distinct_count").alias("unique_tracks"),
        "unique_genres",
        "avg_listen_percentage",
        "complete_listen_rate",
        F.col("top_genre").alias("favorite_genre"),
        F.coalesce(F.try_divide("unique_genres", stream_count), F.lit(0.0)).alias(
            "genre_diversity"
        ),
    )


def compute_country_stats(plays: DataFrame) -> DataFrame:
    """Aggregate weighted plays into user and play counts, average listen percentage and top genre per country."""
    return _aggregate_listening_stats(plays, "user_country", "user_id").select(
        "user_country",
        F.col("distinct_count").alias("user_count"),
        F.col("streams").alias("total_streams"),
        (F.col("streams") / F.col("distinct_count")).alias("avg_streams_per_user"),
        "avg_listen_percentage",
        "top_genre",
    )
