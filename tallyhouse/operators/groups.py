"""Operators that compare rows with the aggregates of their group.

Each group is aggregated to one row and joined back, because a window would shuffle the whole group to a single task.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import SALT_COLUMN, Salting, is_broadcastable
from tallyhouse.scratch import materialize


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_groups(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``agg_df``, which has one row per group, to ``df``. The join is null-safe, consistent with ``groupBy``.

    Without keys, ``agg_df`` must have a single row, whose columns are added to every row.
    """
    if not keys:
        aggregates = agg_df.select(F.struct(*agg_df.columns)).scalar()
        return df.withColumn("_figures", aggregates).select(*df.columns, "_figures.*")
    if not is_broadcastable(agg_df):
        # Spark estimates an aggregate to be about as large as its input; materializing it gives the actual size.
        agg_df = materialize(agg_df)
    if not is_broadcastable(agg_df):
        salting = Salting.plan(
            df,
            F.xxhash64(*(F.col(key).try_cast(df.schema[key].dataType) for key in keys)),
        )
        df, agg_df, keys = (
            salting.deal(df),
            salting.repeat(agg_df),
            [*keys, SALT_COLUMN],
        )
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(agg_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        SALT_COLUMN, *key_aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **agg_exprs: Column
) -> DataFrame:
    """Add the named group aggregates to each row. ``df`` is not shuffled if they are small enough to broadcast."""
    agg_df = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return join_groups(df, materialize(agg_df) if keys else agg_df, keys)


def filter_above_group_mean(
    df: DataFrame, keys: Sequence[str], value_column: str, mean: str = "group_mean"
) -> DataFrame:
    """Keep rows whose ``value_column`` is strictly above the group mean, added as the column named by ``mean``."""
    non_null_df = df.where(F.col(value_column).isNotNull())
    return with_group_aggregates(
        non_null_df, keys, **{mean: F.avg(value_column)}
    ).where(F.col(value_column) > F.col(mean))


def filter_at_group_max(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Keep rows whose ``value_column`` equals the group maximum, including ties."""
    non_null_df = df.where(F.col(value_column).isNotNull())
    with_max_df = with_group_aggregates(
        non_null_df, keys, _greatest=F.max(value_column)
    )
    return with_max_df.where(F.col(value_column) == F.col("_greatest")).drop(
        "_greatest"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``. Nulls sort first."""
    return _deduplicate_by_key(
        df, keys, F.min_by(_non_key_struct(df, keys), F.struct(*order_by))
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row according to ``order_by``. Nulls sort first."""
    return _deduplicate_by_key(
        df, keys, F.max_by(_non_key_struct(df, keys), F.struct(*order_by))
    )


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*(name for name in df.columns if name not in keys))


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], row_selector: Column
) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(row_selector.alias("_winner"))
        .select(*keys, "_winner.*")
        .select(*df.columns)
    )


def common_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys present in both DataFrames. Each side is deduplicated before the join."""
    return (
        left.select(*keys).distinct().join(right.select(*keys).distinct(), list(keys))
    )
