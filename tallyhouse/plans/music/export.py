"""End-to-end music job: load, profile, clean and aggregate three CSV inputs, and export six CSV outputs."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import total
from tallyhouse.operators.cleaning import column_value_counts
from tallyhouse.operators.groups import union_by_name
from tallyhouse.plans.music import schemas, statistics
from tallyhouse.plans.music.cleaning import (
    MusicTables,
    clean_listeners,
    clean_songs,
    with_account_age,
    with_listen_metrics,
    with_song_features,
)
from tallyhouse.plans.music.quality import (
    compute_audio_statistics,
    build_quality_report,
)
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import Paths, read_csv
from tallyhouse.sources.exports import CsvExport

log = logging.getLogger(__name__)

# The play count column of each statistics output.
_STREAM_COLUMNS = {
    "track_analytics": "stream_count",
    "genre_analytics": "total_streams",
    "user_analytics": "stream_count",
    "country_analytics": "total_streams",
}


@dataclass(frozen=True)
class ExportResult:
    """The input data profile (one row per column or feature) and the outputs as read back from their files."""

    quality: list[Row]
    audio_features: list[Row]
    outputs: dict[str, DataFrame]

    def summary(self) -> DataFrame:
        """Return the ``row_count`` of each output and, for the statistics outputs, the total play count."""

        def summarise(name: str, output: DataFrame) -> DataFrame:
            stream_total = (
                total(_STREAM_COLUMNS[name])
                if name in _STREAM_COLUMNS
                else F.lit(None).cast("bigint")
            )
            return output.agg(
                F.lit(name).alias("output_name"),
                F.count("*").alias("row_count"),
                stream_total.alias("stream_total"),
            )

        return union_by_name(
            summarise(name, output) for name, output in self.outputs.items()
        )


def build_analytics_tables(music: MusicTables, as_of: datetime) -> dict[str, DataFrame]:
    """Build the six outputs, keyed by name. Plays are joined to songs and listeners once for all four statistics."""
    # Recompute the listen metrics after materializing: they take more space than the two durations they derive from.
    joined_df = statistics.weighted_plays(music).drop(
        "age_group", "listen_percentage", "complete_listen"
    )
    weighted_df = with_listen_metrics(materialize(joined_df))
    return {
        "songs_processed": with_song_features(music.songs),
        "users_processed": with_account_age(music.listeners, as_of),
        "track_analytics": statistics.compute_track_stats(weighted_df, music.songs),
        "genre_analytics": statistics.compute_genre_stats(weighted_df),
        "user_analytics": statistics.compute_listener_stats(
            weighted_df, music.listeners, weighted_by_user=True
        ),
        "country_analytics": statistics.compute_country_stats(weighted_df),
    }


def export_analytics(
    spark: SparkSession,
    song_paths: Paths,
    play_paths: Paths,
    listener_paths: Paths,
    output_folder: str,
    as_of: datetime,
) -> ExportResult:
    """Run the job, atomically replacing the outputs of any earlier run in the same folder."""

    def load(paths: Paths, schema: str) -> DataFrame:
        # Each input is read several times, so materialize it to parse the CSV only once.
        return materialize(read_csv(spark, paths, schema))

    inputs = [
        (song_paths, schemas.SONGS_SCHEMA),
        (play_paths, schemas.PLAYS_SCHEMA),
        (listener_paths, schemas.LISTENERS_SCHEMA),
    ]
    songs, plays, listeners = run_concurrently(
        spark, [partial(load, *source) for source in inputs]
    )

    # The audio statistics and the imputation medians share the same value counts.
    value_counts = column_value_counts(songs)
    quality, audio_features, cleaned_songs = run_concurrently(
        spark,
        [
            build_quality_report(
                {"songs": songs, "song_streams": plays, "listeners": listeners}
            ).collect,
            lambda: compute_audio_statistics(songs, value_counts).collect(),
            lambda: clean_songs(songs, value_counts),
        ],
    )
    for row in (*quality, *audio_features):
        log.info("Input profile: %s", row.asDict())

    tables = build_analytics_tables(
        MusicTables(plays, cleaned_songs, clean_listeners(listeners)), as_of
    )
    export = CsvExport(spark, output_folder)
    export.write(tables)
    return ExportResult(
        quality,
        audio_features,
        {name: export.read(name, df.schema) for name, df in tables.items()},
    )
