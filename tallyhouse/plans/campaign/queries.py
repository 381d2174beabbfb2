"""Campaign queries over the ``bank_contacts`` table in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.association import correlation_matrix
from tallyhouse.operators.distributions import (
    histogram,
    kernel_density,
    pairwise_histograms,
)
from tallyhouse.operators.ordering import sample_rows
from tallyhouse.operators.profiling import (
    category_shares,
    column_profile,
    describe_columns,
)
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.runs import consecutive_runs
from tallyhouse.plans.campaign import balances, deposits, features
from tallyhouse.scratch import create_scratch_folder
from tallyhouse.sources.tables import read_table

log = logging.getLogger(__name__)


def _read_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_contacts")


def bank_random_rows(
    spark: SparkSession, data_dir: str, count: int = 10, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of rows for inspection."""
    return sample_rows(_read_contacts(spark, data_dir), ["contact_id"], count, seed)


def bank_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column: type, missing and distinct counts, and summary statistics."""
    return column_profile(_read_contacts(spark, data_dir))


def bank_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev, min, max and exact quartiles of balance, age, call duration and call count."""
    return describe_columns(_read_contacts(spark, data_dir), deposits.NUMERIC_COLUMNS)


def bank_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proportion of each value in every categorical column."""
    shares = category_shares(
        _read_contacts(spark, data_dir), [*deposits.CATEGORICAL_COLUMNS, "deposit"]
    )
    return shares.withColumnRenamed("count", "contacts")


def bank_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of balance, age, call duration and call count."""
    return correlation_matrix(_read_contacts(spark, data_dir), deposits.NUMERIC_COLUMNS)


def bank_pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise 2D histograms of balance, age and call duration, as an alternative to scatter plots."""
    return pairwise_histograms(
        _read_contacts(spark, data_dir), ["balance", "age", "duration"]
    ).withColumnRenamed("count", "contacts")


def balance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return balance counts and densities in 30 equal-width bins."""
    return histogram(_read_contacts(spark, data_dir), "balance").withColumnRenamed(
        "count", "contacts"
    )


def balance_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a kernel density estimate of the balances."""
    return kernel_density(_read_contacts(spark, data_dir), "balance")


def balance_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of the balances, overall and per education level."""
    return balances.compute_box_plot_stats(_read_contacts(spark, data_dir), "education")


def balance_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client with the highest balance and the proportion of clients above twice the mean."""
    return balances.summarize_high_balances(_read_contacts(spark, data_dir))


def balance_order_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact k-th smallest balance for 11 evenly spaced values of k."""
    return balances.compute_order_statistics(_read_contacts(spark, data_dir))


def job_mean_balance(
    spark: SparkSession, data_dir: str, floor: int = balances.BALANCE_FLOOR
) -> DataFrame:
    """Return the mean of the balances above ``floor`` per job, in descending order."""
    return balances.mean_above_floor(_read_contacts(spark, data_dir), "job", floor)


def top_balances_per_job(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the clients with the top ``count`` distinct balances per job, including ties."""
    contacts = _read_contacts(spark, data_dir).select("contact_id", "job", "balance")
    return top_per_group(contacts, "balance", count, "balance_rank", by=["job"])


def higher_education_accounts(
    spark: SparkSession, data_dir: str, education: str = "higher"
) -> DataFrame:
    """Return the contact IDs and account numbers of clients whose education level exactly matches ``education``."""
    contacts = _read_contacts(spark, data_dir)
    return contacts.where(contacts["education"] == education).select(
        "contact_id", "account_no"
    )


def account_checksum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, invalid and malformed account numbers per job."""
    return balances.audit_account_checksums(_read_contacts(spark, data_dir), "job")


def consecutive_long_calls(
    spark: SparkSession, data_dir: str, min_seconds: int = 100
) -> DataFrame:
    """Return calls in runs of three or more consecutive IDs that each lasted at least ``min_seconds``, sorted by ID."""
    calls = _read_contacts(spark, data_dir).select("contact_id", "duration")
    return consecutive_runs(
        calls, "contact_id", calls["duration"] >= min_seconds
    ).orderBy("contact_id")


def deposit_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response counts and the deposit rate per education level."""
    return deposits.summarize_responses_by(_read_contacts(spark, data_dir), "education")


def bank_group_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deposit rate and age statistics per marital status and education level."""
    return deposits.compute_group_statistics(
        _read_contacts(spark, data_dir), ["marital", "education"]
    )


def age_slot_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deposit rate and balance statistics per age band."""
    return deposits.compute_age_band_statistics(_read_contacts(spark, data_dir))


def cumulative_deposit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative deposit rate by balance and, separately, by age."""
    return deposits.compute_cumulative_rates(
        _read_contacts(spark, data_dir), ["balance", "age"]
    )


def cumulative_deposit_grid(
    spark: SparkSession, data_dir: str, steps: int = 100
) -> DataFrame:
    """Return the cumulative deposit rate over a grid of exact balance and age percentiles."""
    return deposits.compute_cumulative_rate_grid(
        _read_contacts(spark, data_dir), "balance", "age", steps
    )


def campaign_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the imputed and encoded feature table, then read it back."""
    tables = features.open_feature_tables(
        spark, create_scratch_folder(spark, "features")
    )
    features.prepare_features(_read_contacts(spark, data_dir), tables)
    return tables.read("features")


def deposit_predictor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their mutual information with the deposit label."""
    return deposits.rank_predictors(_read_contacts(spark, data_dir))


def deposit_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted deposit probability for each call and log the test set metrics."""
    predictions, metrics = deposits.predict_deposits(_read_contacts(spark, data_dir))
    log.info("Deposit model on the test rows: %s", metrics)
    return predictions
