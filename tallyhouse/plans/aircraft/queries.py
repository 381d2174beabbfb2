"""Backlog queries over the ``plane_orders`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.aircraft import backlog
from tallyhouse.sources.tables import read_table


def backlog_year_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly backlog with a row per year and a column per month."""
    return backlog.backlog_by_year(read_table(spark, data_dir, "plane_orders"))


def backlog_month_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly backlog with a row per month and a column per year."""
    return backlog.backlog_by_month(read_table(spark, data_dir, "plane_orders"))


def open_orders_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open orders, customers and aircraft at each month end, per model series."""
    return backlog.count_open_orders_by_model(
        read_table(spark, data_dir, "plane_orders")
    )
