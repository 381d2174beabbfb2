"""Balance statistics and account number validation for campaign contacts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import share, total
from tallyhouse.functions.text import luhn_valid
from tallyhouse.operators.distributions import box_stats
from tallyhouse.operators.groups import join_groups, with_group_aggregates
from tallyhouse.operators.quantiles import order_statistics, value_counts

BALANCE_FLOOR = 2200


def summarize_high_balances(contacts: DataFrame, multiplier: float = 2) -> DataFrame:
    """Return the highest-balance client and the count and share of balances above ``multiplier`` times the mean."""
    balance = F.col("balance")
    top_client = (
        contacts.select("contact_id", "age", "job", "balance")
        .orderBy(balance.desc(), "contact_id")
        .limit(1)
    )
    is_high_balance = balance > multiplier * F.col("mean_balance")
    stats = with_group_aggregates(contacts, [], mean_balance=F.avg(balance)).agg(
        F.max("mean_balance").alias("mean_balance"),
        F.count_if(is_high_balance).alias("above_count"),
        share(is_high_balance).alias("above_proportion"),
    )
    return join_groups(top_client.where(balance.isNotNull()), stats, [])


def compute_order_statistics(contacts: DataFrame, steps: int = 10) -> DataFrame:
    """Return the exact balances at ``steps + 1`` evenly spaced positions ``k``, from the minimum to the maximum."""
    balance_counts = value_counts(contacts, "balance")
    last_position = balance_counts.agg(total("count")).first()[0] - 1
    positions = [step * last_position // steps for step in range(steps + 1)]
    return order_statistics(balance_counts, positions).withColumnRenamed(
        "value", "balance"
    )


def compute_box_plot_stats(contacts: DataFrame, group_column: str) -> DataFrame:
    """Compute box plot statistics of the balance per ``group_column`` value, plus an overall row where it is null."""
    rollup_keys = F.array_distinct(F.array(F.col(group_column), F.lit(None)))
    balance_counts = value_counts(
        contacts.withColumn(group_column, F.explode(rollup_keys)),
        "balance",
        [group_column],
    )
    return box_stats(balance_counts, [group_column]).select(
        group_column,
        F.col("value_count").alias("contacts"),
        *("p25", "p50", "p75", "whisker_low", "whisker_high", "outlier_count"),
    )


def mean_above_floor(
    contacts: DataFrame, group_column: str, floor: int = BALANCE_FLOOR
) -> DataFrame:
    """Return the mean of the balances above ``floor`` per ``group_column`` value, in descending order."""
    means = (
        contacts.where(F.col("balance") > floor)
        .groupBy(group_column)
        .agg(F.avg("balance").alias("avg_balance"))
    )
    return means.orderBy(F.desc("avg_balance"), group_column)


def audit_account_checksums(contacts: DataFrame, group_column: str) -> DataFrame:
    """Count the account numbers that pass the Luhn check, fail it or are malformed, per ``group_column`` value."""
    validity_counts = contacts.groupBy(
        group_column, luhn_valid(F.col("account_no")).alias("valid")
    ).count()
    is_valid, count = F.col("valid"), F.col("count")
    return validity_counts.groupBy(group_column).agg(
        total(F.when(is_valid, count)).alias("valid_count"),
        total(F.when(~is_valid, count)).alias("invalid_count"),
        total(F.when(is_valid.isNull(), count)).alias("malformed_count"),
    )
