"""Aggregate expressions. Each uses a fixed-size buffer, so skewed keys are partially aggregated before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, defaulting to 0."""
    return total(F.when(condition, value))


def rate(flag: Column) -> Column:
    """Return the fraction of non-null flags that are true."""
    return F.avg(flag.cast("int"))


def share(condition: Column) -> Column:
    """Return the fraction of all rows matching ``condition``, treating null as false."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the mean of the non-null values, weighted by ``weight``."""
    return F.try_divide(
        F.sum(value.cast("double") * weight), sum_if(value.isNotNull(), weight)
    )


def most_frequent(value: Column, count: Column) -> Column:
    """Return the non-null mode, choosing the smallest on ties. Expects one row per value with its ``count``."""
    sort_key = F.struct((-count).alias("rank"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]
