import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.skew import (
    FIRST_OF_PAIR,
    Salting,
    find_hot_keys,
    is_broadcastable,
    join_lookup,
)
from tests.support.compare import assert_rows, settings

# Disable broadcast joins and adaptive query execution so that neither can mask skew.
SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and a sixth have a null key."""
    return spark.range(0, 24_000, 1, 32).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 <> 1 THEN id END AS k"
    )


@pytest.fixture
def lookup(spark):
    return spark.createDataFrame(
        [(7, "a"), (7, "b"), (2, "c"), (None, "d"), (-1, "e")], "k int, v string"
    )


def test_salting_plan_detects_hot_keys(spark, rows):
    assert set(Salting.plan(rows, F.col("k")).hot) == {7, None}
    assert (
        Salting.plan(spark.range(10_000), F.col("id")).hot
        == Salting.plan(spark.range(0), F.col("id")).hot
        == []
    )


def test_find_hot_keys_handles_multiple_and_composite_keys(rows):
    rows = rows.selectExpr(
        "k",
        "if(k = 7, 'often', string(k)) AS partner",
        "monotonically_increasing_id() AS id",
    )
    hot_keys = find_hot_keys(rows, "k", "partner", "id", ("k", "partner"))
    hot_pair_hashes = set(Salting.plan(rows, F.xxhash64("k", "partner")).hot)
    assert len(hot_pair_hashes) == 2
    assert list(map(set, hot_keys.values())) == [
        {7, None},
        {"often", None},
        set(),
        hot_pair_hashes,
    ]
    assert find_hot_keys(rows.limit(0), "k", "partner") == {"k": [], "partner": []}


def test_is_broadcastable_uses_session_threshold(spark):
    assert is_broadcastable(spark.range(1_000))
    assert not is_broadcastable(spark.range(10**9))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_preserves_join_result_and_balances_partitions(
    spark, rows, lookup, how
):
    with settings(spark, SHUFFLE_JOIN_SETTINGS):
        joined_df = join_lookup(rows, lookup, "k", how)
        assert_rows(joined_df, rows.join(lookup, "k", how).collect())
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert max(partition_sizes) < sum(partition_sizes) / 6


def test_join_flags_non_hot_pairs_once_and_salts_hot_pairs(spark, lookup):
    df = spark.range(0, 24_000, 1, 32).selectExpr(
        "if(id % 3 = 2, nullif(id % 500, 9), 7) AS k",
        "if(id % 3 = 0, 1, nullif(id % 700, 9)) AS partner",
    )
    with settings(spark, SHUFFLE_JOIN_SETTINGS):
        joined_df = join_lookup(df, lookup, "k", "left", paired_with="partner")
        expected_df = df.join(lookup, "k", "left")
        assert_rows(joined_df.drop(FIRST_OF_PAIR), expected_df.collect())
        pair_counts = expected_df.groupBy("k", "partner").count().collect()
        flag_counts_df = joined_df.groupBy("k", "partner").agg(
            F.count_if(FIRST_OF_PAIR), F.count(FIRST_OF_PAIR)
        )
        assert_rows(
            flag_counts_df,
            [
                (*pair, 0, 0) if pair == [7, 1] else (*pair, 1, count)
                for *pair, count in pair_counts
            ],
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert max(partition_sizes) < sum(partition_sizes) / 6
