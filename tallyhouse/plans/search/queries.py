"""Search queries over the ``songs`` table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.nested import to_json_document
from tallyhouse.operators.cleaning import without_nan
from tallyhouse.operators.groups import join_groups
from tallyhouse.operators.search import match, sorted_hits, top_terms
from tallyhouse.plans.search.song_index import TermIndex, mood, build_song_documents
from tallyhouse.scratch import create_scratch_folder
from tallyhouse.sources.tables import read_table

_DISPLAY_COLUMNS = ("track_id", "artists", "track_name")


def _tie_break_order() -> list[Column]:
    return [F.asc_nulls_last(name) for name in _DISPLAY_COLUMNS]


def artist_search(
    spark: SparkSession, data_dir: str, query: str = "Orvane Teshlin"
) -> DataFrame:
    """Return the ten songs whose artists best match the query."""
    return match(
        read_table(spark, data_dir, "songs").select(*_DISPLAY_COLUMNS),
        "artists",
        query,
        _tie_break_order(),
    )


def song_term_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index of artist names and song titles in a scratch folder and return its postings."""
    index = TermIndex(spark, create_scratch_folder(spark, "terms"))
    index.rebuild(read_table(spark, data_dir, "songs"))
    return index.read()


def song_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each song as a JSON document for a search service."""
    documents = build_song_documents(read_table(spark, data_dir, "songs"))
    return documents.select(
        "track_id", to_json_document(documents.columns).alias("document")
    )


def mood_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return song counts per mood, ranked by descending count, with the mean popularity of all songs."""
    songs = read_table(spark, data_dir, "songs")
    mood_buckets = top_terms(songs.select(mood(F.col("energy")).alias("mood")), "mood")
    avg_popularity = songs.agg(F.avg("popularity").alias("average_popularity"))
    return join_groups(
        mood_buckets.select("mood", "bucket_no", "doc_count"), avg_popularity, []
    )


def highest_energy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten songs with the highest energy."""
    songs = without_nan(
        read_table(spark, data_dir, "songs").select(*_DISPLAY_COLUMNS, "energy")
    )
    return sorted_hits(songs, "energy", _tie_break_order())
