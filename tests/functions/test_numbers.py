import math

import pandas as pd
import pytest

from tallyhouse.functions.numbers import (
    Bands,
    clip,
    equal_width_bin,
    finite,
    nan_to_null,
    to_number,
)
from tests.support.compare import evaluate


def test_missing_and_infinite_values(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, nan_to_null, values, "double") == [
        1.5,
        None,
        math.inf,
        -math.inf,
        None,
    ]
    assert evaluate(spark, finite, values, "double") == [1.5, None, None, None, None]
    assert evaluate(spark, finite, [-(2**31)], "int") == [-(2**31)]


def test_clip_preserves_null(spark):
    ages = [12, 13, 50, 101, None]
    assert evaluate(spark, lambda age: clip(age, 13, 100), ages, "int") == [
        13,
        13,
        50,
        100,
        None,
    ]
    assert evaluate(spark, lambda age: clip(age, high=100), ages, "int") == [
        12,
        13,
        50,
        100,
        None,
    ]


def test_to_number_parses_only_plain_decimals(spark):
    texts = [
        "2.0",
        "-3",
        "+04",
        "1,234",
        "1e3",
        ".5",
        "5.",
        "NaN",
        " 1",
        "1\n",
        "٣",
        "",
        None,
    ]
    assert evaluate(spark, to_number, texts) == [2.0, -3.0, 4.0, *[None] * 10]


@pytest.mark.parametrize("right_closed", [True, False])
def test_bands_match_pandas_cut(spark, right_closed):
    bands = Bands([0, 25, 50, 100], ["low", "middle", "high"], right_closed)
    values = [-1.0, 0.0, 0.5, 25.0, 25.5, 50.0, 100.0, 101.0, math.nan]
    expected = pd.cut(values, bands.edges, right=right_closed, labels=bands.labels)
    assert evaluate(spark, bands.label, values, "double") == [
        None if pd.isna(label) else label for label in expected
    ]


def test_bands_reject_mismatched_edge_and_label_counts():
    with pytest.raises(ValueError, match="one edge more"):
        Bands([0, 1], ["a", "b"])


@pytest.mark.parametrize(
    ("low", "high"), [(-7, 83), (0, 2**60 + 14), (-(2**63), 2**63 - 1)]
)
def test_integers_on_an_edge_fall_into_the_upper_bin(spark, low, high):
    edges = [low - (-(high - low) * step // 30) for step in range(1, 30)]
    values = [low, *edges, *(edge - 1 for edge in edges), high, None]
    bins = evaluate(
        spark, lambda value: equal_width_bin(value, low, high, 30), values, "bigint"
    )
    assert bins == [0, *range(1, 30), *range(29), 29, None]
