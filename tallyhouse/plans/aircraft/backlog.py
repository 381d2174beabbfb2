"""Compute the monthly backlog from the raw order book."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import total
from tallyhouse.functions.dates import (
    MONTH_NAMES,
    parse_month_name,
    month_start,
    year_month,
)
from tallyhouse.functions.numbers import to_number
from tallyhouse.operators.groups import join_groups
from tallyhouse.operators.intervals import (
    covered_month_ends,
    count_distinct_open_owners,
    sum_open_intervals,
)
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.csv_files import Paths, read_csv_as_text

# Years outside this range are treated as typos. The range also limits the calendar to about 7,000 months.
YEAR_RANGE = (1678, 2261)
# The order book has only a delivery year, so delivery is assumed to be on the first day of this month.
DELIVERY_MONTH = 12


def read_order_book(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the order book as strings, normalizing headers such as ``Delivery Year `` to ``delivery_year``."""
    book = read_csv_as_text(spark, paths)
    return book.toDF(*("_".join(header.lower().split()) for header in book.columns))


def _parse_year(column: str) -> Column:
    text = F.trim(column)
    year = F.when(text.rlike(r"\A[0-9]{4}\z"), text).cast("int")
    return F.when(year.between(*YEAR_RANGE), year)


def aggregate_order_intervals(
    book: DataFrame, by: Sequence[str] = (), delivery_month: int = DELIVERY_MONTH
) -> DataFrame:
    """Count ``orders`` and sum their ``units`` by group, order date (``start``) and delivery date (``end``).

    Orders with unparseable dates are dropped, and an unparseable total counts as 0 units.
    """
    start = month_start(
        _parse_year("order_year"), parse_month_name(F.trim("order_month"))
    )
    end = month_start(_parse_year("delivery_year"), F.lit(delivery_month))
    intervals = book.groupBy(*by, start.alias("start"), end.alias("end")).agg(
        F.count("*").alias("orders"),
        total(to_number(F.trim("order_total"))).alias("units"),
    )
    # Filter after the checkpoint; otherwise predicate pushdown would cause every date to be parsed twice.
    return checkpoint(intervals).dropna(subset=["start", "end"])


def _units_by_month_end(intervals: DataFrame) -> DataFrame:
    in_production = sum_open_intervals(intervals, {"units": F.col("units")})
    return (
        covered_month_ends(intervals)
        .join(in_production, "month_end", "left")
        .fillna(0.0)
    )


def monthly_backlog(book: DataFrame) -> DataFrame:
    """Return the number of aircraft in production at each month end between the first order and the last delivery."""
    return _units_by_month_end(aggregate_order_intervals(book)).select(
        year_month(F.col("month_end")).alias("year_month"),
        F.col("units").alias("units_in_production"),
    )


def _backlog_by_year_month(book: DataFrame) -> DataFrame:
    return _units_by_month_end(aggregate_order_intervals(book)).select(
        F.year("month_end").alias("backlog_year"),
        F.month("month_end").alias("backlog_month"),
        "units",
    )


def backlog_by_year(book: DataFrame) -> DataFrame:
    """Pivot the backlog to a row per year and a column per month; months outside the book's date range are null."""
    month_columns = [
        F.sum(F.when(F.col("backlog_month") == month_number, F.col("units"))).alias(
            f"units_{month_name}"
        )
        for month_number, month_name in enumerate(MONTH_NAMES, start=1)
    ]
    return _backlog_by_year_month(book).groupBy("backlog_year").agg(*month_columns)


def backlog_by_month(book: DataFrame) -> DataFrame:
    """Pivot the backlog to a row per month, in calendar order, and a column per year."""
    return (
        _backlog_by_year_month(book)
        .groupBy("backlog_month")
        .pivot("backlog_year")
        .sum("units")
        .orderBy("backlog_month")
    )


def count_open_orders_by_model(book: DataFrame) -> DataFrame:
    """Count open orders, their distinct customers and their aircraft at each month end, per model series."""
    by = ["model_series"]
    intervals = aggregate_order_intervals(book, [*by, "customer_name"])
    totals = sum_open_intervals(
        intervals, {"open_orders": F.col("orders"), "units": F.col("units")}, by
    )
    customer_counts = count_distinct_open_owners(
        intervals, "customer_name", "customers", by
    )
    joined = join_groups(totals, customer_counts, ["month_end", *by], "left").fillna(
        0, ["customers"]
    )
    return joined.select("month_end", *by, "open_orders", "customers", "units")
