import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import (
    SLICE_COLUMN,
    with_row_number,
    range_partition,
    sample_rows,
    running_totals,
    top_rows,
)
from tallyhouse.operators.runs import consecutive_runs
from tests.support.compare import assert_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_row_numbers_follow_sort_order_across_partitions(spark):
    df = spark.range(500).repartition(5)
    assert_rows(
        with_row_number(df, "n", [F.desc("id")], first=10),
        [(499 - offset, 10 + offset) for offset in range(500)],
    )


def test_unordered_row_numbers_have_no_gaps(spark):
    skewed_df = spark.range(0, 900, 1, 9).where("id < 50 or id between 400 and 649")
    assert sorted(row.n for row in with_row_number(skewed_df, "n").collect()) == list(
        range(1, 301)
    )
    assert with_row_number(skewed_df.limit(0), "n").count() == 0


def test_running_totals_with_nulls_duplicates_and_decimals(spark):
    amounts = [None, 5, 5, 5, -2, None, 2**40] * 30
    df = spark.createDataFrame(
        list(enumerate(amounts)), "step int, amount bigint"
    ).repartition(3)
    sum_exprs = {"total": F.col("amount"), "tenths": F.lit(Decimal("0.1"))}
    totals = accumulate(amount or 0 for amount in amounts)
    expected = [
        (step, amounts[step], total, Decimal(step + 1) / 10)
        for step, total in enumerate(totals)
    ]
    assert_rows(running_totals(df, ["step"], sum_exprs), expected)
    assert_rows(
        running_totals(df, ["step"], sum_exprs).where("step % 2 = 1"), expected[1::2]
    )


def test_running_totals_reset_per_group(spark):
    rng = random.Random(4)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), step, rng.randrange(9))
        for step in range(400)
    ]
    group_totals, expected = Counter(), []
    for group, step, amount in rows:
        group_totals[group] += amount
        expected.append((group, step, group_totals[group]))
    df = spark.createDataFrame(rows, "g string, step int, amount int")
    assert_rows(
        running_totals(df, ["step"], {"amount": F.col("amount")}, by=["g"]), expected
    )


def test_duplicate_keys_are_split_across_range_partitions(spark):
    duplicates_df = spark.range(0, 8000, 1, 16).select(F.lit("same").alias("key"))
    partition_sizes = [
        row["count"]
        for row in range_partition(duplicates_df, ["key"])
        .groupBy(SLICE_COLUMN)
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) <= 2000


def test_top_rows_are_numbered_in_order(spark):
    assert_rows(
        top_rows(spark.range(100), [F.desc("id")], 3, "place"),
        [(1, 99), (2, 98), (3, 97)],
        ordered=True,
    )
    assert_rows(
        top_rows(spark.range(0, 3, 1, 3), [F.desc("id")], 10, "place"),
        [(1, 2), (2, 1), (3, 0)],
        ordered=True,
    )


def test_sampling_depends_only_on_seed_and_keys(spark):
    df = spark.range(1000)
    sample = sample_rows(df, ["id"], 10, seed=1).collect()
    assert len(set(sample)) == 10
    assert (
        sample_rows(
            df.orderBy(F.desc("id")).repartition(7), ["id"], 10, seed=1
        ).collect()
        == sample
    )
    assert sample_rows(df, ["id"], 10, seed=2).collect() != sample
    assert sample_rows(df.limit(4), ["id"], 10, seed=1).count() == 4


def test_sampling_is_uniform(spark):
    df = spark.range(0, 20, 1, 1)
    sample_counts = Counter(
        row.id
        for seed in range(100)
        for row in sample_rows(df, ["id"], 10, seed).collect()
    )
    assert all(30 <= sample_counts[key] <= 70 for key in range(20))


def test_consecutive_runs_end_at_id_gap_or_failed_predicate(spark):
    visits = [
        (1, 10),
        (2, 109),
        (3, 150),
        (4, None),
        (5, 145),
        (6, 100),
        (7, 199),
        (9, 188),
        (10, 120),
    ]
    runs = consecutive_runs(
        spark.createDataFrame(visits, "id int, people int"),
        "id",
        F.col("people") >= 100,
    )
    assert_rows(runs, [(5, 145, 5, 3), (6, 100, 5, 3), (7, 199, 5, 3)])


def test_consecutive_runs_span_partitions(spark):
    rng = random.Random(5)
    ids = [key for key in range(-300, 900) if 0 <= key < 500 or rng.random() < 0.7] + [
        2**63 - n for n in (3, 2, 1)
    ]
    runs = [
        [key for _, key in run]
        for _, run in groupby(enumerate(ids), lambda pair: pair[1] - pair[0])
    ]
    df = spark.createDataFrame([(key,) for key in ids], "id bigint").repartition(4)
    expected = [(key, run[0], len(run)) for run in runs if len(run) >= 3 for key in run]
    assert_rows(consecutive_runs(df, "id", F.lit(True)), expected)
