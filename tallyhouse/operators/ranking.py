"""Dense ranks, computed on distinct values and joined back to avoid a window over an entire group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.groups import join_groups
from tallyhouse.operators.ordering import running_totals
from tallyhouse.operators.quantiles import value_counts


def value_ranks(
    df: DataFrame,
    value_column: str,
    rank_column: str,
    by: Sequence[str] = (),
    descending: bool = True,
) -> DataFrame:
    """Return each group's distinct non-null values with their 1-based dense rank. Null keys form their own group."""
    order_by = [F.desc("value") if descending else F.asc("value")]
    ranked_df = running_totals(
        value_counts(df, value_column, by), order_by, {"_rank": F.lit(1)}, by
    )
    return ranked_df.select(
        *by, F.col("value").alias(value_column), F.col("_rank").alias(rank_column)
    )


def with_dense_rank(
    df: DataFrame, value_column: str, rank_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the descending dense rank of ``value_column`` within each group. Null values get a null rank."""
    return join_groups(
        df, value_ranks(df, value_column, rank_column, by), [*by, value_column], "left"
    )


def top_per_group(
    df: DataFrame, value_column: str, n: int, rank_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows whose value is among the ``n`` largest distinct values of their group, with their dense rank."""
    return join_groups(
        df,
        value_ranks(df, value_column, rank_column, by).where(F.col(rank_column) <= n),
        [*by, value_column],
    )
