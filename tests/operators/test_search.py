import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.corpus import character_counts, remove_words
from tallyhouse.operators.search import find_one, match, postings, top_terms
from tests.support.compare import assert_rows


@pytest.fixture
def documents(spark):
    rows = [
        (1, "Red fox"),
        (2, "red, RED & blue hen"),
        (2, "blue"),
        (3, "?!"),
        (4, None),
    ]
    return spark.createDataFrame(rows, "id int, text string")


def test_bm25_scores(documents):
    def compute_bm25(term_freq, doc_length):
        return (
            math.log(1 + 1.5 / 2.5)
            * 2.2
            * term_freq
            / (term_freq + 1.2 * (0.25 + 0.75 * doc_length / (7 / 3)))
        )

    hits = match(documents, "text", "rEd wolf", ["id"]).drop("text")
    assert_rows(
        hits,
        [(1, 2, compute_bm25(2, 4), 2), (2, 1, compute_bm25(1, 2), 2)],
        ordered=True,
    )


def test_total_hits_is_not_limited_by_page_size(documents):
    assert_rows(
        match(documents, "text", "blue red", ["id"], size=1).select(
            "text", "total_hits"
        ),
        [("red, RED & blue hen", 3)],
    )


@pytest.mark.parametrize("query", ["wolf", "", "?!"])
def test_unmatched_query_returns_no_rows(documents, query):
    assert match(documents, "text", query, ["id"]).isEmpty()


def test_document_frequency_counts_rows_and_not_keys(documents):
    index = postings(documents, "id", {"body": "text"}).where(
        F.col("term").isin("red", "blue")
    )
    assert_rows(
        index,
        [("body", "red", 1, 1, 2), ("body", "red", 2, 2, 2), ("body", "blue", 2, 2, 2)],
    )


def test_top_terms_break_ties_by_value(documents):
    assert_rows(
        top_terms(documents, "id", size=2), [(1, 2, 2), (2, 1, 1)], ordered=True
    )


def test_find_one_always_returns_one_row(documents):
    assert_rows(
        find_one(documents, F.col("id") >= 2, ["text", "id"]), [(5, 4, "?!", 3)]
    )
    assert_rows(find_one(documents, F.col("text") == "red fox", ["id"]), [(5, 0, None)])


def test_character_counts_use_code_points(spark):
    texts = ["abcaA", "e\N{COMBINING ACUTE ACCENT} 😀\n\0", "", None, "😀\U0010ffff"]
    counts = Counter("".join(filter(None, texts)))
    result = character_counts(
        spark.createDataFrame([(text,) for text in texts], "text string"), "text"
    )
    assert_rows(result, [(ord(char), char, count) for char, count in counts.items()])


def test_remove_words_requires_exact_match(spark):
    df = spark.createDataFrame(
        [("The cat the\tcat the,",), ("the",), (None,)], "text string"
    )
    assert_rows(
        remove_words(df, "text", ["the"]),
        [(["The", "cat", "cat", "the,"], 1), ([], 1), ([], 0)],
    )
