"""Play count and average track duration per genre and day."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_day
from tallyhouse.plans.landing.delivery import Delivery
from tallyhouse.plans.landing.store import ItemStore
from tallyhouse.sources.csv_files import Paths, publish_csv_file, read_csv

log = logging.getLogger(__name__)

PLAYS_SCHEMA = "track_id string, listen_time timestamp_ntz"
SONGS_SCHEMA = "track_id string, track_genre string, duration_ms bigint"
KPI_SCHEMA = (
    "track_genre string, listen_date date, avg_duration_ms double, stream_count bigint, "
    "avg_duration_minutes double"
)
KPI_KEY = ["track_genre", "listen_date"]
KPI_FILE = "genre_kpi.csv"

MS_PER_MINUTE = 60_000


def compute_daily_genre_totals(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute the totals underlying the KPI, which are additive across deliveries of plays.

    A play counts once per matching row in ``songs``. Both sides are pre-aggregated before the join, so a popular
    track contributes one row per day regardless of its play count.
    """
    daily_plays = plays.groupBy(
        "track_id", to_day(F.col("listen_time")).alias("listen_date")
    ).count()
    listing_totals = songs.groupBy("track_id", "track_genre").agg(
        F.count("*").alias("listings"),
        F.count("duration_ms").alias("timed_listings"),
        F.sum(F.col("duration_ms").cast("double")).alias("listed_ms"),
    )
    return (
        daily_plays.join(listing_totals, "track_id")
        .groupBy(*KPI_KEY)
        .agg(
            F.sum(F.col("count") * F.col("listings")).alias("stream_count"),
            F.sum(F.col("count") * F.col("timed_listings")).alias("timed_count"),
            F.sum(F.col("count") * F.col("listed_ms")).alias("total_duration_ms"),
        )
    )


def with_averages(totals: DataFrame) -> DataFrame:
    """Add average track duration, in milliseconds and minutes, to the output of :func:`compute_daily_genre_totals`."""
    avg_ms = F.try_divide("total_duration_ms", "timed_count")
    return totals.withColumns(
        {
            "avg_duration_ms": avg_ms,
            "avg_duration_minutes": F.round(avg_ms / MS_PER_MINUTE, 2),
        }
    )


def select_kpi_columns(kpi: DataFrame) -> DataFrame:
    return kpi.select(
        *KPI_KEY, "avg_duration_ms", "stream_count", "avg_duration_minutes"
    )


def compute_daily_kpi(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute the KPI per genre and day from raw values. Plays with no matching track are dropped."""
    return select_kpi_columns(with_averages(compute_daily_genre_totals(plays, songs)))


def publish_kpi(
    spark: SparkSession, play_paths: Paths, song_paths: Paths, output_folder: str
) -> str:
    """Compute the KPI from CSV files, publish it as a single CSV file and return its path."""
    plays = read_csv(spark, play_paths, PLAYS_SCHEMA)
    songs = read_csv(spark, song_paths, SONGS_SCHEMA)
    path = publish_csv_file(
        compute_daily_kpi(plays, songs),
        output_folder,
        KPI_FILE,
        ["listen_date", "track_genre"],
    )
    log.info("Published the genre KPI as %s", path)
    return path


def store_latest_kpi(
    spark: SparkSession, output_folder: str, store: ItemStore
) -> DataFrame:
    """Load the latest file in ``output_folder`` into ``store`` and return the stored KPI with its ``id``.

    Ids are row positions, so rows from earlier KPI files are deleted in the same commit; otherwise a shorter file
    would leave stale rows.
    """
    delivery = Delivery.from_folder(spark, output_folder)
    if (latest_key := delivery.newest()) is None:
        raise FileNotFoundError(f"There is no data file in {output_folder}")
    is_kpi = F.substring_index("object_key", "/", -1) == KPI_FILE
    store.load(
        delivery.where(F.col("object_key") == latest_key),
        keep_empty_text=True,
        retiring=is_kpi,
    )
    log.info("Loaded %s; the store holds %d items", latest_key, store.items.count())
    return store.typed(KPI_SCHEMA)


def publish_and_store_kpi(
    spark: SparkSession,
    play_paths: Paths,
    song_paths: Paths,
    output_folder: str,
    store_folder: str,
) -> DataFrame:
    """Run the daily pipeline: publish the KPI, then load it into a keyed store. Safe to retry after any step."""
    publish_kpi(spark, play_paths, song_paths, output_folder)
    return store_latest_kpi(spark, output_folder, ItemStore(spark, store_folder))
