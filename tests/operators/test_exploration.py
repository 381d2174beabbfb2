"""Test that cleaning, profiling and chart statistics match pandas and NumPy."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.association import correlation_matrix, mutual_information
from tallyhouse.operators.cleaning import fill_null_strings, impute_median
from tallyhouse.operators.distributions import (
    box_stats,
    histogram,
    kernel_density,
    pairwise_histograms,
)
from tallyhouse.operators.profiling import column_profile, data_quality
from tallyhouse.operators.quantiles import value_counts
from tests.support.compare import assert_rows


def make_single_column_df(spark, values, data_type="bigint"):
    return spark.createDataFrame([(value,) for value in values], f"v {data_type}")


def test_imputation(spark):
    rows = [(1, math.nan, None, None), (2, 4.0, None, ""), (None, None, None, "x")]
    df = spark.createDataFrame(
        rows, "whole int, fraction double, nothing int, name string"
    )
    expected = [
        (1.0, 4.0, None, "unknown"),
        (2.0, 4.0, None, ""),
        (1.5, 4.0, None, "x"),
    ]
    assert_rows(fill_null_strings(impute_median(df)), expected)


def test_profiling_treats_nan_as_null(spark):
    df = spark.createDataFrame(
        [("", math.nan), ("", None), ("", None), (None, 1.0)], "name string, x double"
    )
    assert_rows(
        data_quality(df), [("name", "string", 4, 1, 2), ("x", "double", 4, 3, 2)]
    )
    assert_rows(
        column_profile(df),
        [
            ("name", "text", 3, 1, 1, *[None] * 4),
            ("x", "numeric", 1, 3, 1, 1.0, None, 1.0, 1.0),
        ],
    )


@pytest.mark.parametrize(
    "values",
    [np.random.default_rng(9).lognormal(size=300).tolist(), [4.0, 4.0]],
    ids=["skewed", "flat"],
)
def test_histogram(spark, values):
    (counts, edges), (densities, _) = np.histogram(values, 30), np.histogram(
        values, 30, density=True
    )
    expected = zip(range(30), edges, edges[1:], counts, densities)
    assert_rows(
        histogram(
            make_single_column_df(spark, [*values, None, math.nan], "double"), "v"
        ),
        expected,
    )


def test_kernel_density_is_accurate_in_tails(spark):
    values = np.array([*np.random.default_rng(10).integers(0, 100, 2000), 5000])
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min(), values.max(), 200)
    expected = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(1) / (
        bandwidth * math.sqrt(math.tau)
    )
    curve = (
        kernel_density(make_single_column_df(spark, values.tolist()), "v")
        .orderBy("point_no")
        .toPandas()
    )
    np.testing.assert_allclose(curve["v"], grid)
    np.testing.assert_allclose(
        curve["density"], np.where(expected < 1e-30, 0, expected), rtol=1e-9, atol=0
    )
    assert kernel_density(make_single_column_df(spark, [3, 3, None]), "v").isEmpty()


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    assert_rows(
        box_stats(value_counts(make_single_column_df(spark, [-7, 0, 2, 4, 10]), "v")),
        [(0.0, 2.0, 4.0, 5, 0.0, 10.0, 1)],
    )


def test_whiskers_are_clamped_to_quartiles(spark):
    assert_rows(
        box_stats(value_counts(make_single_column_df(spark, [0, 100, 100, 100]), "v")),
        [(75.0, 100.0, 100.0, 4, 75.0, 100.0, 1)],
    )


def test_pairwise_histograms_skip_only_pairs_with_nulls(spark):
    df = spark.createDataFrame(
        [(0, 5, None), (10, 5, 1), (5, 5, 2)], "a int, b int, c int"
    )
    cells = [
        ("a", "b", 0, 0, 1),
        ("a", "b", 1, 0, 2),
        ("a", "c", 1, 0, 1),
        ("a", "c", 1, 1, 1),
    ]
    assert_rows(
        pairwise_histograms(df, ["a", "b", "c"], bins=2),
        [*cells, ("b", "c", 0, 0, 1), ("b", "c", 0, 1, 1)],
    )


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(11)
    pdf = pd.DataFrame({"a": rng.normal(size=70), "flat": 0.1})
    pdf["b"] = (pdf["a"] + rng.normal(size=70) + 1e4).mask(rng.random(70) < 0.3)
    expected = [
        (
            x,
            y,
            len(pdf[[x, y]].dropna()),
            None if "flat" in (x, y) else pdf[x].corr(pdf[y]),
        )
        for x in pdf
        for y in pdf
    ]
    assert_rows(
        correlation_matrix(spark.createDataFrame(pdf).repartition(9), list(pdf)),
        expected,
    )


def test_mutual_information_of_predictive_and_uninformative_features(spark):
    label = F.col("id") < 50
    df = spark.range(100).select(
        "id",
        F.when(label, "yes").alias("tell"),
        (F.col("id") % 2).alias("noise"),
        F.lit(7).alias("tied"),
    )
    result = mutual_information(df, label, ["tell", "noise"], ["id", "tied"])
    assert_rows(
        result, [("tell", 2, 1.0), ("noise", 2, 0.0), ("id", 10, 1.0), ("tied", 1, 0.0)]
    )
