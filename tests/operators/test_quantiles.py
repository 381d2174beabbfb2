import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.quantiles import (
    describe,
    order_statistics,
    quantiles,
    value_counts,
)
from tests.support.compare import assert_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

FRACTIONS = {"low": 0.0, "p10": 0.1, "median": 0.5, "p75": 0.75, "high": 1.0}
GROUPS = {
    "wide": np.random.default_rng(6).normal(size=500).tolist(),
    "tied": [3.0] * 300 + [1.0, 8.0],
    "even": [1.0, 2.0],
    None: [7.0],
}
PARAMETRIZE_IN_MEMORY_LIMIT = pytest.mark.parametrize(
    "limit", [1000, 0], ids=["in memory", "sorted over the cluster"]
)


@pytest.fixture
def rows(spark):
    records = [
        (group, value) for group, values in GROUPS.items() for value in [*values, None]
    ]
    return spark.createDataFrame(records, "g string, v double")


@PARAMETRIZE_IN_MEMORY_LIMIT
def test_group_quantiles_match_numpy(rows, limit):
    result = quantiles(
        value_counts(rows, "v", ["g"]),
        FRACTIONS,
        ["g"],
        [F.sum("count")],
        max_values_in_memory=limit,
    )
    assert_rows(
        result,
        [
            (g, len(values), *np.quantile(values, list(FRACTIONS.values())))
            for g, values in GROUPS.items()
        ],
    )


@PARAMETRIZE_IN_MEMORY_LIMIT
def test_global_quantiles_match_numpy(rows, limit):
    expected = np.quantile(sum(GROUPS.values(), []), list(FRACTIONS.values()))
    assert_rows(
        quantiles(value_counts(rows, "v"), FRACTIONS, max_values_in_memory=limit),
        [expected],
    )


def test_describe_matches_pandas(rows):
    def compute_expected_stats(values):
        summary = pd.Series(values).describe()[
            ["count", "mean", "std", "min", "max", "25%", "50%", "75%"]
        ]
        return [None if pd.isna(stat) else stat for stat in summary]

    assert_rows(
        describe(value_counts(rows, "v", ["g"]), ["g"]),
        [(g, *compute_expected_stats(values)) for g, values in GROUPS.items()],
    )


def test_stddev_is_numerically_stable_with_large_offset(spark):
    shifted_df = spark.range(10**15, 10**15 + 3)
    assert describe(value_counts(shifted_df, "id")).first().std_value == 1.0


def test_describe_handles_empty_input(spark):
    assert_rows(describe(value_counts(spark.range(0), "id")), [(0, *[None] * 7)])


def test_order_statistics_count_duplicates_separately(spark):
    df = spark.createDataFrame([(v,) for v in (40, 10, None, 20, 20, 30)], "v int")
    assert_rows(
        order_statistics(value_counts(df, "v"), [4, 0, 1, 2, 2, 5, -1]),
        [(0, 10), (1, 20), (2, 20), (4, 40)],
    )
