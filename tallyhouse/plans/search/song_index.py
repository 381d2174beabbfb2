"""The song document store and its inverted index."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import finite, nan_to_null
from tallyhouse.operators.search import postings
from tallyhouse.plans.music.schemas import AUDIO_FEATURES, SONGS_SCHEMA
from tallyhouse.sources.csv_files import Paths, read_csv
from tallyhouse.sources.documents import DocumentStore
from tallyhouse.sources.durable import TableSet

log = logging.getLogger(__name__)

MAPPING = "track_id string, artist_name string, song_title string, mood string, energy float, popularity int"
TEXT_FIELDS = {"artist_name": "artists", "song_title": "track_name"}

HAPPY_ENERGY_THRESHOLD = 0.8
SAD_ENERGY_THRESHOLD = 0.4


def mood(energy: Column) -> Column:
    """Classify high energy as ``happy``, low energy as ``sad`` and the rest, including null and NaN, as ``neutral``."""
    cleaned_energy = nan_to_null(energy)
    return (
        F.when(cleaned_energy > HAPPY_ENERGY_THRESHOLD, "happy")
        .when(cleaned_energy < SAD_ENERGY_THRESHOLD, "sad")
        .otherwise("neutral")
    )


def build_song_documents(songs: DataFrame) -> DataFrame:
    """Add the mood and mapped fields to each song. NaN and infinity become null, as JSON cannot represent them."""
    features = {name: finite(F.col(name)) for name in AUDIO_FEATURES}
    features["energy"] = finite(F.col("energy").cast("float"))
    text_fields = {field: F.col(column) for field, column in TEXT_FIELDS.items()}
    return songs.withColumn("mood", mood(F.col("energy"))).withColumns(
        {**features, **text_fields}
    )


def load_songs(spark: SparkSession, song_paths: Paths, store_folder: str) -> DataFrame:
    """Append songs from CSV files to the document store and return all stored documents."""
    store = DocumentStore(spark, store_folder, MAPPING)
    store.append(build_song_documents(read_csv(spark, song_paths, SONGS_SCHEMA)))
    documents = store.read()
    log.info("The song store holds %d documents", documents.count())
    return documents


class TermIndex:
    """An inverted index of artist names and song titles, stored in ``folder``.

    Postings are sorted by term across files, so a lookup reads only the row groups whose range contains the term.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = "field_name string, term string, track_id string, occurrences bigint, document_frequency bigint"
        self._tables = TableSet(spark, folder, {"postings": schema})

    def rebuild(self, songs: DataFrame) -> None:
        # Include track_id in the sort key so the postings of a very common term are split across files.
        sorted_postings = postings(songs, "track_id", TEXT_FIELDS).orderBy(
            "field_name", "term", "track_id"
        )
        self._tables.replace({"postings": sorted_postings})

    def read(self) -> DataFrame:
        return self._tables.read("postings")

    def lookup(self, field_name: str, term: str) -> DataFrame:
        return self.read().where(
            (F.col("field_name") == field_name)
            & (F.col("term") == F.lower(F.lit(term)))
        )
