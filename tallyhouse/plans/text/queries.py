"""Text queries over the ``documents`` and ``songs`` tables in a data directory."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import letter_score
from tallyhouse.operators.corpus import character_counts, remove_words
from tallyhouse.operators.parallelism import ensure_min_partitions
from tallyhouse.sources.tables import read_table

STOP_WORDS = ("the", "and", "of")

# The 22 Hebrew letters map to 1-9, 10-90 and 100-400. Of the final forms, only mem
# has a value.
_HEBREW_ALPHABET = "אבגדהוזחטיכלמנסעפצקרשת"
HEBREW_LETTER_VALUES = {
    **{
        letter: (index % 9 + 1) * 10 ** (index // 9)
        for index, letter in enumerate(_HEBREW_ALPHABET)
    },
    "\N{HEBREW LETTER FINAL MEM}": 40,
}


def character_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each character in the documents."""
    return character_counts(
        ensure_min_partitions(read_table(spark, data_dir, "documents").select("text")),
        "text",
    )


def stop_word_removal(
    spark: SparkSession, data_dir: str, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Tokenize each document and remove the stop words."""
    return remove_words(
        ensure_min_partitions(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        ),
        "text",
        stop_words,
    )


def title_letter_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the numeric values of the Hebrew letters in each song title."""
    score = letter_score(F.col("track_name"), HEBREW_LETTER_VALUES)
    return read_table(spark, data_dir, "songs").select(
        "track_id", "track_name", score.alias("score")
    )
