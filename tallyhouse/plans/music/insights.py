"""Key insights from the listening data, each with a metric and a one-sentence summary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import most_frequent
from tallyhouse.functions.numbers import percent
from tallyhouse.functions.text import one_decimal
from tallyhouse.operators.groups import union_by_name
from tallyhouse.plans.music.cleaning import COMPLETE_ABOVE_PERCENT, MusicTables
from tallyhouse.plans.music.statistics import (
    additive_listen_aggregates,
    get_top_tracks,
    weighted_plays,
)
from tallyhouse.scratch import checkpoint
from tallyhouse.session import run_concurrently


def build_insights(music: MusicTables) -> DataFrame:
    """Build insights for the top track, genre and country, the top genre per age group, and overall engagement.

    Ties are broken by the smallest ``subject``. Insights with a null ``figure`` are dropped.
    """
    plays = weighted_plays(music)
    segments, top_track = run_concurrently(
        plays.sparkSession,
        [
            lambda: checkpoint(
                plays.groupBy("user_country", "age_group", "track_genre").agg(
                    *additive_listen_aggregates()
                )
            ),
            lambda: checkpoint(get_top_tracks(plays, music.songs, 1)),
        ],
    )
    segment_insights = (
        build_insight(segments)
        for build_insight in (
            _top_genre_insight,
            _engagement_insight,
            _age_group_genre_insights,
            _top_country_insight,
        )
    )
    insights = union_by_name([_top_track_insight(top_track), *segment_insights])
    return insights.where(F.col("figure").isNotNull()).select(
        "category", "age_group", "subject", "figure", "insight"
    )


def _insight_columns(
    category: str, metric: Column, template: str, *format_args: str | Column
) -> list[Column]:
    return [
        F.lit(category).alias("category"),
        metric.cast("double").alias("figure"),
        F.format_string(template, *format_args).alias("insight"),
    ]


def _top_subject_per_group(
    segments: DataFrame, subject_column: str, count_column: str, *group_by: str
) -> DataFrame:
    """Return the ``subject`` with the highest sum of ``count_column`` per group, with that sum as ``total``."""
    totals = (
        segments.dropna(subset=[*group_by, subject_column])
        .groupBy(*group_by, subject_column)
        .agg(F.sum(count_column).alias("total"))
    )
    top_subject = most_frequent(F.col(subject_column), F.col("total"))
    return totals.groupBy(*group_by).agg(
        top_subject.alias("subject"), F.max("total").alias("total")
    )


def _top_track_insight(top_track: DataFrame) -> DataFrame:
    template = "'%s' by %s holds its audience best, with %d plays by %d listeners and a score of %s."
    score = F.col("engagement_score")
    format_args = (
        "track_name",
        "artists",
        "stream_count",
        "unique_listeners",
        one_decimal(score),
    )
    return top_track.select(
        F.col("track_id").alias("subject"),
        *_insight_columns("Top Performing Tracks", score, template, *format_args),
    )


def _top_genre_insight(segments: DataFrame) -> DataFrame:
    columns = _insight_columns(
        "Popular Genres",
        F.col("total"),
        "'%s' leads the genres with %d plays.",
        "subject",
        "total",
    )
    return _top_subject_per_group(segments, "track_genre", "plays").select(
        "subject", *columns
    )


def _engagement_insight(segments: DataFrame) -> DataFrame:
    avg_listen_percentage = F.try_divide(F.sum("heard"), F.sum("measured"))
    completion_rate = percent(F.sum("completed"), F.sum("plays"))
    template = f"A play covers %s%% of its track on average, and %s%% of plays get past {COMPLETE_ABOVE_PERCENT}%%."
    return segments.agg(
        *_insight_columns(
            "User Engagement",
            avg_listen_percentage,
            template,
            one_decimal(avg_listen_percentage),
            one_decimal(completion_rate),
        )
    )


def _age_group_genre_insights(segments: DataFrame) -> DataFrame:
    template = "Listeners in the age group '%s' turn to '%s' most, with %d plays."
    columns = _insight_columns(
        "Age Demographics", F.col("total"), template, "age_group", "subject", "total"
    )
    return _top_subject_per_group(segments, "track_genre", "plays", "age_group").select(
        "age_group", "subject", *columns
    )


def _top_country_insight(segments: DataFrame) -> DataFrame:
    template = "%s is the busiest country, with %d plays."
    columns = _insight_columns(
        "Geographic Trends", F.col("total"), template, "subject", "total"
    )
    return _top_subject_per_group(segments, "user_country", "streams").select(
        "subject", *columns
    )
