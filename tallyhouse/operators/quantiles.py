"""Exact quantiles and order statistics.

These operators work on a *frequency table*: the group keys, each distinct ``value`` and its ``count``. Building
it combines duplicate values map-side, before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.groups import join_groups
from tallyhouse.operators.ordering import running_totals
from tallyhouse.scratch import checkpoint

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Spark's percentile buffers a group's distinct values in a single task; this many use a few megabytes.
MAX_VALUES_IN_MEMORY = 100_000


def value_counts(
    df: DataFrame, column: str | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Build a frequency table of non-null values per group, checkpointed because callers read it repeatedly."""
    values_df = df.select(
        *by, (F.col(column) if isinstance(column, str) else column).alias("value")
    )
    return checkpoint(
        values_df.where(F.col("value").isNotNull()).groupBy(*by, "value").count()
    )


def with_cumulative_counts(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``group_size`` and ``smaller``, the total count of smaller values in the group, to a frequency table."""
    with_size_df = join_groups(
        counts_df, counts_df.groupBy(*by).agg(F.sum("count").alias("group_size")), by
    )
    cumulative_df = running_totals(
        with_size_df, ["value"], {"smaller": F.col("count")}, by
    )
    return cumulative_df.withColumn("smaller", F.col("smaller") - F.col("count"))


def quantiles(
    counts_df: DataFrame,
    probabilities: dict[str, float],
    by: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
    max_values_in_memory: int = MAX_VALUES_IN_MEMORY,
) -> DataFrame:
    """Compute the named quantiles and ``extra_aggs`` of a frequency table, returning one row per group.

    The quantile ``p`` is the value at 0-based position ``p * (n - 1)``, interpolated linearly. Falls back to a
    distributed sort if any group has too many distinct values for a single task.
    """
    oversized_groups = (
        counts_df.groupBy(*by).count().where(F.col("count") > max_values_in_memory)
    )
    if not oversized_groups.isEmpty():
        quantile_exprs = [
            _interpolate_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ]
        return (
            with_cumulative_counts(counts_df, by)
            .groupBy(*by)
            .agg(*extra_aggs, *quantile_exprs)
        )

    quantile_array = F.percentile(
        "value", list(probabilities.values()), F.col("count")
    ).alias("_quantiles")
    quantile_columns = {
        name: F.col("_quantiles")[index] for index, name in enumerate(probabilities)
    }
    return (
        counts_df.groupBy(*by)
        .agg(*extra_aggs, quantile_array)
        .withColumns(quantile_columns)
        .drop("_quantiles")
    )


def _covers_position(position: Column) -> Column:
    return (F.col("smaller") <= position) & (
        position < F.col("smaller") + F.col("count")
    )


def _interpolate_quantile(probability: float) -> Column:
    position = (F.col("group_size") - 1) * probability
    lower = F.max(F.when(_covers_position(F.floor(position)), F.col("value"))).cast(
        "double"
    )
    upper = F.max(F.when(_covers_position(F.ceil(position)), F.col("value"))).cast(
        "double"
    )
    upper_weight = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - upper_weight) + upper * upper_weight
    )


def order_statistics(counts_df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Return the ``value`` at each 0-based sorted position ``k`` of an ungrouped frequency table.

    Duplicate values each occupy their own position.
    """
    position_array = F.lit(sorted(set(positions))).cast("array<bigint>")
    return with_cumulative_counts(counts_df).select(
        F.explode(F.filter(position_array, _covers_position)).alias("k"), "value"
    )


def describe(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and quartiles for each group of a frequency table."""
    value = F.col("value").cast("double")
    count = F.col("count")
    means = counts_df.groupBy(*by).agg(
        (F.sum(value * count) / F.sum(count)).alias("_mean")
    )
    # Use two-pass variance, since a plain sum of squares suffers catastrophic cancellation for large values.
    variance = F.try_divide(
        F.sum(count * (value - F.col("_mean")) ** 2), F.sum(count) - 1
    )
    agg_exprs = [
        F.coalesce(F.sum(count), F.lit(0)).alias("value_count"),
        F.max("_mean").alias("mean_value"),
        F.sqrt(variance).alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]
    return quantiles(join_groups(counts_df, means, by), QUARTILES, by, agg_exprs)
