"""Month-end aggregates of open intervals, given rows with inclusive ``start`` and ``end`` dates.

To avoid joining every row to a calendar, rows are first aggregated per distinct interval. The date range bounds
the number of these intervals, and only they are exploded into month ends.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_ends


def _explode_month_ends() -> Column:
    return F.explode(month_ends(F.col("start"), F.col("end"))).alias("month_end")


def covered_month_ends(intervals: DataFrame) -> DataFrame:
    """Return every ``month_end`` from the earliest start to the latest end."""
    return intervals.agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    ).select(_explode_month_ends())


def sum_open_intervals(
    intervals: DataFrame, amounts: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Sum the named amounts for each group and ``month_end`` that has an open interval."""
    totals_df = intervals.groupBy(*by, "start", "end").agg(
        *(F.sum(expr).alias(name) for name, expr in amounts.items())
    )
    exploded_df = totals_df.select(_explode_month_ends(), *by, *amounts)
    return exploded_df.groupBy("month_end", *by).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )


def count_distinct_open_owners(
    intervals: DataFrame, owner_column: str, output_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the distinct non-null owners with an open interval for each group and ``month_end``."""
    valid_intervals = intervals.where(
        F.col(owner_column).isNotNull() & (F.col("start") <= F.col("end"))
    )
    # Keep one row per owner and start date, so the date range also bounds the window partition size.
    longest_intervals = valid_intervals.groupBy(*by, owner_column, "start").agg(
        F.max("end").alias("end")
    )
    preceding_window = (
        Window.partitionBy(*by, owner_column)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_uncovered_day = F.greatest(
        "start", F.date_add(F.max("end").over(preceding_window), 1)
    )
    return sum_open_intervals(
        longest_intervals.withColumn("start", first_uncovered_day),
        {output_column: F.lit(1)},
        by,
    )
