"""Data quality checks on the raw music tables, before any cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import (
    MaxLength,
    ForeignKey,
    NotNull,
    Tables,
    Unique,
)
from tallyhouse.operators.groups import union_by_name
from tallyhouse.operators.profiling import data_quality, describe_columns
from tallyhouse.plans.music.schemas import AUDIO_FEATURES

RULES = {
    "song_key": Unique("songs", ["track_id"]),
    "listener_key": Unique("listeners", ["user_id"]),
    "play_key": Unique("song_streams", ["user_id", "track_id"]),
    "play_required": NotNull("song_streams", ["user_id", "track_id"]),
    "play_track_length": MaxLength("song_streams", "track_id", 255),
    "play_song_reference": ForeignKey("song_streams", "track_id", "songs"),
    "play_listener_reference": ForeignKey("song_streams", "user_id", "listeners"),
}


def build_quality_report(tables: Tables) -> DataFrame:
    """Report each column's type and missing value count, with the row and duplicate counts of its ``dataset``."""
    return union_by_name(
        data_quality(table).select(F.lit(name).alias("dataset"), "*")
        for name, table in tables.items()
    )


def compute_audio_statistics(
    songs: DataFrame, value_counts: DataFrame | None = None
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each audio ``feature``."""
    return describe_columns(songs, AUDIO_FEATURES, value_counts).select(
        F.col("column_name").alias("feature"),
        *(
            "value_count",
            "mean_value",
            "std_value",
            "min_value",
            "p25",
            "p50",
            "p75",
            "max_value",
        ),
    )
