import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions import text
from tallyhouse.plans.text.queries import HEBREW_LETTER_VALUES
from tests.support.compare import evaluate


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("aZé٣²_ \t\n\r\x1f\x85\xa0\N{EM SPACE}\N{ZERO WIDTH SPACE},-語😀ΣİЖ"),
        min_size=50,
    )
)
def test_text_functions_match_python(spark, texts):
    functions = (
        text.strip,
        text.is_blank,
        text.item_count,
        text.word_count,
        text.search_tokens,
    )
    actual = evaluate(
        spark,
        lambda value: F.struct(*(f(value).alias(f.__name__) for f in functions)),
        texts,
    )
    for value, row in zip(texts, actual):
        tokens = [token.lower() for token in re.findall(r"[^\W_]+", value)]
        word_count = len(re.findall(r"\w+", value))
        assert tuple(row) == (
            value.strip(),
            not value.strip(),
            value.count(",") + 1,
            word_count,
            tokens,
        )


def test_null_text_has_no_items_or_words(spark):
    assert (
        evaluate(spark, text.item_count, [None])
        == evaluate(spark, text.word_count, [None])
        == [0]
    )
    assert evaluate(spark, text.split_words, [None, " a\tb\xa0c\r\n"]) == [
        [],
        ["a", "b\xa0c"],
    ]


def test_letter_scores(spark):
    titles = ["שלום", "תת a-]^", "ךןףץ", "", None]
    assert evaluate(
        spark, lambda title: text.letter_score(title, HEBREW_LETTER_VALUES), titles
    ) == [376, 800, 0, 0, 0]
    assert evaluate(
        spark,
        lambda title: text.letter_score(title, {"]": 1, "^": 2, "-": 4}),
        titles[1:2],
    ) == [7]


def test_luhn_accepts_exactly_one_check_digit(spark):
    # Synthetic test data; none of these is a real account number.
    candidates = [f"7992739871{digit}" for digit in range(10)]
    assert evaluate(spark, text.luhn_valid, candidates) == [
        digit == 3 for digit in range(10)
    ]
    assert evaluate(spark, text.luhn_valid, ["0", "5", "00059", "18" * 500]) == [
        True,
        False,
        True,
        True,
    ]
    assert (
        evaluate(spark, text.luhn_valid, ["", " 18", "1-8", "18\n", "١٨", None])
        == [None] * 6
    )


def test_one_decimal(spark):
    assert evaluate(spark, text.one_decimal, [0.25, 0.75, 1e7, -3.14], "double") == [
        "0.2",
        "0.8",
        "10000000.0",
        "-3.1",
    ]
