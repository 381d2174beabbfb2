"""Music queries over the ``songs``, ``listeners`` and ``song_streams`` tables in a data directory."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import audit_constraints
from tallyhouse.operators.ordering import running_totals
from tallyhouse.plans.music import cleaning, estimates, insights, quality, statistics
from tallyhouse.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

AS_OF = datetime(2024, 6, 1)


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, data_dir, name)
        for name in ("songs", "song_streams", "listeners")
    }


def _load_cleaned_tables(
    spark: SparkSession, data_dir: str, *extra_song_columns: str
) -> cleaning.MusicTables:
    """Load the cleaned tables. Extra song columns are opt-in because each numeric one requires computing a median."""
    plays, songs, listeners = read_tables(
        spark, data_dir, "song_streams", "songs", "listeners"
    )
    songs = songs.select(
        "track_id",
        "artists",
        "track_name",
        "track_genre",
        "duration_ms",
        *extra_song_columns
    )
    return cleaning.MusicTables(
        plays, cleaning.clean_songs(songs), cleaning.clean_listeners(listeners)
    )


def music_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, missing values per column and duplicate rows in the raw tables, and log their schemas."""
    tables = _read_raw_tables(spark, data_dir)
    for name, table in tables.items():
        log.info("Columns of %s: %s", name, table.schema.simpleString())
    return quality.build_quality_report(tables).drop("column_type")


def music_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the unique, not-null, length and foreign key constraints."""
    return audit_constraints(_read_raw_tables(spark, data_dir), quality.RULES)


def audio_feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics, including exact quartiles, for the nine audio features."""
    return quality.compute_audio_statistics(read_table(spark, data_dir, "songs"))


def songs_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song catalogue with missing values imputed, durations clipped and derived features added."""
    return cleaning.with_song_features(
        cleaning.clean_songs(read_table(spark, data_dir, "songs"))
    )


def listeners_cleaned(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return cleaned listeners with age group and account age, and log the number of unparseable dates."""
    listeners = read_table(spark, data_dir, "listeners")
    log.info(
        "%d created_at values could not be parsed",
        cleaning.count_unreadable_creation_times(listeners),
    )
    return cleaning.with_account_age(cleaning.clean_listeners(listeners), as_of)


def plays_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each play with cleaned song and listener attributes and the percentage of the track played."""
    return cleaning.enrich_plays(_load_cleaned_tables(spark, data_dir, "popularity"))


def track_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play count, reach, completion and engagement metrics per track."""
    music = _load_cleaned_tables(spark, data_dir)
    return statistics.compute_track_stats(statistics.weighted_plays(music), music.songs)


def top_engaging_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten tracks with the highest engagement score."""
    music = _load_cleaned_tables(spark, data_dir)
    return statistics.get_top_tracks(statistics.weighted_plays(music), music.songs)


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play, track and listener counts, popularity and completion metrics per genre."""
    return statistics.compute_genre_stats(
        statistics.weighted_plays(_load_cleaned_tables(spark, data_dir, "popularity"))
    )


def listener_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play count, diversity, completion metrics and favourite genre per user."""
    music = _load_cleaned_tables(spark, data_dir)
    return statistics.compute_listener_stats(
        statistics.join_plays_with_songs(music), music.listeners
    )


def country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user and play counts, average listen percentage and top genre per country."""
    return statistics.compute_country_stats(
        statistics.weighted_plays(_load_cleaned_tables(spark, data_dir))
    )


def music_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key insights, each with a metric value and a one-sentence summary."""
    return insights.build_insights(_load_cleaned_tables(spark, data_dir))


def listening_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all plays chronologically and add a running total of listening time."""
    columns = ["listen_time", "user_id", "track_id", "listen_ms"]
    increments = {"row_no": F.lit(1), "total_listen_ms": F.col("listen_ms")}
    plays = read_table(spark, data_dir, "song_streams").select(*columns)
    totals = running_totals(
        plays, [F.asc_nulls_last(name) for name in columns], increments
    )
    return totals.select("row_no", *columns, "total_listen_ms")


def approx_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct listener and track counts per genre and month."""
    return estimates.estimate_genre_reach(
        *read_tables(spark, data_dir, "song_streams", "songs")
    )


def approx_listen_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily quartiles of listen duration."""
    return estimates.estimate_listen_quartiles(
        read_table(spark, data_dir, "song_streams")
    )
