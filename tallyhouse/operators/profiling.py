"""Data profiling: missing values, duplicates, distinct values and summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyhouse.functions.aggregates import total, sum_if
from tallyhouse.functions.numbers import finite
from tallyhouse.operators.cleaning import (
    columns_of_type,
    column_value_counts,
    without_nan,
)
from tallyhouse.operators.quantiles import describe


def data_quality(df: DataFrame) -> DataFrame:
    """Return one row per column with its type and ``missing_count``, plus the table's ``row_count`` and
    ``duplicate_rows``. The first occurrence of a row is not counted as a duplicate.
    """
    occurrences = F.col("_copies")
    distinct_df = (
        without_nan(df).groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    )
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(column_type).alias("column_type"),
            total(occurrences).alias("row_count"),
            sum_if(F.col(name).isNull(), occurrences).alias("missing_count"),
            total(occurrences - 1).alias("duplicate_rows"),
        )
        for name, column_type in df.dtypes
    ]
    return distinct_df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``count`` per ``column_name`` and ``category``, including nulls, in a single pass."""
    string_df = df.select(*(F.col(name).cast("string") for name in columns))
    return (
        string_df.unpivot([], list(columns), "column_name", "category")
        .groupBy("column_name", "category")
        .count()
    )


def category_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return :func:`category_counts` with each category's ``proportion`` of all rows."""
    return category_counts(df, columns).withColumn(
        "proportion", F.col("count") / df.agg(F.count("*")).scalar()
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its kind and exact non-missing, missing and distinct counts.

    Numeric columns also get a mean, standard deviation, minimum and maximum.
    """
    df = without_nan(df)
    numeric_columns = columns_of_type(df, NumericType)

    def build_column_stats(name: str) -> Column:
        numeric_value = (F.col(name) if name in numeric_columns else F.lit(None)).cast(
            "double"
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit("numeric" if name in numeric_columns else "text").alias("kind"),
            F.count(name).alias("value_count"),
            (F.count("*") - F.count(name)).alias("missing_count"),
            F.avg(numeric_value).alias("mean_value"),
            F.stddev_samp(numeric_value).alias("std_value"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )

    summary = df.agg(
        F.array(*map(build_column_stats, df.columns)).alias("columns")
    ).select(F.inline("columns"))
    distinct_counts = (
        category_counts(df, df.columns)
        .groupBy("column_name")
        .agg(F.count("category").alias("distinct_count"))
    )
    profile = summary.join(distinct_counts, "column_name", "left").fillna(
        0, ["distinct_count"]
    )
    return profile.select(*summary.columns[:4], "distinct_count", *summary.columns[4:])


def describe_columns(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    counts_df: DataFrame | None = None,
) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of each numeric column's finite values."""
    columns = columns_of_type(df, NumericType) if columns is None else list(columns)
    counts_df = column_value_counts(df, columns) if counts_df is None else counts_df
    finite_df = counts_df.where(
        F.col("column_name").isin(columns) & finite(F.col("value")).isNotNull()
    )
    columns_df = df.sparkSession.range(1).select(
        F.explode(F.lit(columns)).alias("column_name")
    )
    return columns_df.join(
        describe(finite_df, ["column_name"]), "column_name", "left"
    ).fillna(0, ["value_count"])
