import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import most_frequent, rate, share, weighted_mean
from tallyhouse.operators import groups
from tallyhouse.operators.pairs import differing_pairs, repeat_rows
from tests.support.compare import assert_rows


@pytest.fixture
def scores(spark):
    rows = [
        ("a", 1, 10),
        ("a", 2, 30),
        ("a", 3, 30),
        ("a", 4, None),
        ("b", 5, 7),
        (None, 6, 1),
        (None, 7, 2),
        ("c", 8, None),
    ]
    return spark.createDataFrame(rows, "g string, id int, score int")


def test_above_group_mean_is_strict(scores):
    assert_rows(
        groups.filter_above_group_mean(scores, ["g"], "score").select("id"),
        [(2,), (3,), (7,)],
    )


def test_group_max_keeps_ties(scores):
    assert_rows(
        groups.filter_at_group_max(scores, ["g"], "score").select("id"),
        [(2,), (3,), (5,), (7,)],
    )
    assert_rows(
        groups.filter_at_group_max(scores, [], "score").select("id"), [(2,), (3,)]
    )


def test_first_and_last_return_one_full_row_per_key(scores):
    last_df = groups.last_per_key(scores, ["g"], ["score", "id"])
    assert_rows(last_df, [("a", 3, 30), ("b", 5, 7), (None, 7, 2), ("c", 8, None)])
    first_df = groups.first_per_key(scores, ["g"], ["score", "id"])
    assert_rows(first_df, [("a", 4, None), ("b", 5, 7), (None, 6, 1), ("c", 8, None)])


def test_union_matches_columns_by_name(spark):
    left_df = spark.createDataFrame([(1, "x")], "a int, b string")
    right_df = spark.createDataFrame([(2.0, 3)], "c double, a int")
    assert_rows(
        groups.union_by_name([left_df, right_df, right_df]),
        [(1, "x", None), (3, None, 2.0), (3, None, 2.0)],
    )


def test_aggregate_expressions(spark):
    counts_df = spark.createDataFrame(
        [("b", 4, 1.0), ("a", 4, 3.0), (None, 9, None), ("c", 2, 8.0)],
        "v string, n int, x double",
    )
    condition, weight = F.col("x") > 2, F.col("n")
    result = counts_df.agg(
        most_frequent(F.col("v"), weight),
        weighted_mean(F.col("x"), weight),
        rate(condition),
        share(condition),
    )
    assert_rows(result, [("a", 3.2, 2 / 3, 0.5)])


@pytest.mark.parametrize("rows_per_tile", [1000, 3])
def test_differing_pairs_match_brute_force(spark, rows_per_tile):
    rng = random.Random(8)
    rows = [
        (
            rng.choice([1, 1, 1, 2, 3]),
            rng.choice([1, 2, 3, None]),
            rng.choice([5, 6, None]),
        )
        for _ in range(60)
    ]
    pairs_df = differing_pairs(
        spark.createDataFrame(rows, "k int, day int, score int"),
        ["k"],
        "day",
        rows_per_tile,
    )
    rows_with_day = [row for row in rows if row[1] is not None]
    assert_rows(
        pairs_df,
        [
            (a[0], a[1:], b[1:])
            for a in rows_with_day
            for b in rows_with_day
            if a[0] == b[0] and a[1] != b[1]
        ],
    )


def test_differing_pairs_scale_to_many_duplicates(spark):
    df = spark.range(1_000_001).select(
        F.lit(1).alias("k"), (F.col("id") == 0).alias("day")
    )
    assert differing_pairs(df, ["k"], "day").count() == 2_000_000


def test_repeats_rows_in_batches(spark):
    repeated_df = repeat_rows(spark.range(-1, 9), F.col("id"), per_task=4)
    assert_rows(
        repeated_df.groupBy("id").count(), [(count, count) for count in range(1, 9)]
    )
