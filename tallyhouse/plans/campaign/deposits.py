"""Deposit rate analysis and deposit prediction."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import rate, total
from tallyhouse.functions.numbers import Bands
from tallyhouse.operators.association import mutual_information
from tallyhouse.operators.classification import (
    ClassificationMetrics,
    evaluate,
    split_name,
    train,
)
from tallyhouse.operators.ordering import running_totals, top_rows
from tallyhouse.operators.quantiles import (
    describe,
    order_statistics,
    quantiles,
    value_counts,
)
from tallyhouse.session import run_concurrently

NUMERIC_COLUMNS = ("balance", "age", "duration", "campaign")
CATEGORICAL_COLUMNS = (
    "job",
    "marital",
    "education",
    "housing",
    "loan",
    "prior_outcome",
)

# Each band includes its lower bound, despite what the labels suggest: age 18 falls in "19-25".
AGE_BANDS = Bands(
    [0, 18, 25, 35, 50, 100],
    ["0-18", "19-25", "26-35", "36-50", "51+"],
    right_closed=False,
)


def deposited() -> Column:
    """Return the client's response as a boolean label, or null unless it is exactly ``yes`` or ``no``."""
    return F.when(F.col("deposit").isin("yes", "no"), F.col("deposit") == "yes")


def summarize_responses_by(contacts: DataFrame, group_column: str) -> DataFrame:
    """Return the response counts and the deposit rate per ``group_column`` value."""
    return contacts.groupBy(group_column).agg(
        F.count_if(deposited()).alias("yes_count"),
        F.count_if(~deposited()).alias("no_count"),
        F.count_if(deposited().isNull()).alias("other_count"),
        rate(deposited()).alias("deposit_rate"),
    )


def compute_group_statistics(
    contacts: DataFrame, group_columns: list[str]
) -> DataFrame:
    """Compute the deposit rate and age statistics for each non-null combination of ``group_columns``."""
    valid_contacts = contacts.dropna(subset=group_columns)
    response_stats = valid_contacts.groupBy(*group_columns).agg(
        F.count(deposited()).alias("decided_count"),
        rate(deposited()).alias("deposit_rate"),
    )
    column_mapping = {
        "value_count": "age_count",
        "mean_value": "age_mean",
        "std_value": "age_std",
        "min_value": "age_min",
        "p25": "age_p25",
        "p50": "age_median",
        "p75": "age_p75",
        "max_value": "age_max",
    }
    age_stats = describe(
        value_counts(valid_contacts, "age", group_columns), group_columns
    ).select(*group_columns, *column_mapping)
    return response_stats.join(
        age_stats.withColumnsRenamed(column_mapping), group_columns, "left"
    ).fillna(0, ["age_count"])


def compute_age_band_statistics(
    contacts: DataFrame, bands: Bands = AGE_BANDS
) -> DataFrame:
    """Compute the deposit rate and the mean and exact median balance per age band, including empty bands."""
    binned = contacts.withColumn("age_slot", bands.label(F.col("age"))).dropna(
        subset=["age_slot"]
    )
    stats = binned.groupBy("age_slot").agg(
        F.count("*").alias("contacts"),
        rate(deposited()).alias("deposit_rate"),
        F.avg("balance").alias("balance_mean"),
    )
    medians = quantiles(
        value_counts(binned, "balance", ["age_slot"]),
        {"balance_median": 0.5},
        ["age_slot"],
    )
    labels = F.posexplode(F.lit(list(bands.labels))).alias("index", "age_slot")
    all_bands = (
        contacts.sparkSession.range(1)
        .select(labels)
        .select("age_slot", (F.col("index") + 1).alias("slot_no"))
    )
    return (
        all_bands.join(stats, "age_slot", "left")
        .join(medians, "age_slot", "left")
        .fillna(0, ["contacts"])
    )


def compute_cumulative_rates(contacts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the deposit rate of labeled contacts at or below each distinct value (``threshold``) of each column."""
    labeled = contacts.where(deposited().isNotNull()).select(
        deposited().alias("deposited"), *columns
    )
    threshold_counts = (
        labeled.unpivot("deposited", list(columns), "column_name", "threshold")
        .dropna()
        .groupBy("column_name", "threshold")
        .agg(F.count("*").alias("contacts"), F.count_if("deposited").alias("deposits"))
    )
    measures = {"contacts": F.col("contacts"), "deposits": F.col("deposits")}
    cumulative_counts = running_totals(
        threshold_counts, ["threshold"], measures, by=["column_name"]
    )
    return cumulative_counts.withColumn(
        "cumulative_rate", F.col("deposits") / F.col("contacts")
    )


def compute_cumulative_rate_grid(
    contacts: DataFrame, x_column: str, y_column: str, steps: int = 100
) -> DataFrame:
    """Compute the deposit rate of labeled contacts at or below each pair of thresholds on two columns.

    The thresholds are the distinct values at ``steps`` exact percentiles. Each contact is counted in one of at most
    ``steps`` squared grid cells, and cumulative sums are then taken along each axis in turn.
    """
    labeled = contacts.where(deposited().isNotNull()).dropna(
        subset=[x_column, y_column]
    )
    axes = {f"{name}_threshold": name for name in (x_column, y_column)}
    thresholds = run_concurrently(
        labeled.sparkSession,
        [partial(_percentiles, labeled, name, steps) for name in axes.values()],
    )

    grid = labeled.sparkSession.range(0, 1, 1, 1)
    for (axis, name), values in zip(axes.items(), thresholds):
        data_type = labeled.schema[name].dataType
        grid = grid.withColumn(axis, F.explode(F.lit(values))).withColumn(
            axis, F.col(axis).cast(data_type)
        )
        labeled = labeled.withColumn(
            axis, _next_threshold(F.col(name), values).cast(data_type)
        )
    responses = labeled.select(*axes, deposited().alias("answer")).unionByName(
        grid.drop("id"), allowMissingColumns=True
    )
    cells = responses.groupBy(*axes).agg(
        F.count("answer").alias("contacts"), F.count_if("answer").alias("deposits")
    )
    for partition_axis, order_axis in (axes, reversed(axes)):
        window = Window.partitionBy(partition_axis).orderBy(order_axis)
        cells = cells.withColumns(
            {name: F.sum(name).over(window) for name in ("contacts", "deposits")}
        )
    return cells.withColumn("cumulative_rate", F.try_divide("deposits", "contacts"))


def _percentiles(rows: DataFrame, column: str, steps: int) -> list:
    """Return the sorted distinct values at the 1-based positions ceil(k * n / steps), for k from 1 to ``steps``."""
    counts = value_counts(rows, column)
    total_count = counts.agg(total("count")).first()[0]
    positions = [(step * total_count - 1) // steps for step in range(1, steps + 1)]
    return sorted({row.value for row in order_statistics(counts, positions).collect()})


def _next_threshold(value: Column, thresholds: Sequence) -> Column:
    """Build a binary search expression for the smallest of the sorted ``thresholds`` that is at least ``value``."""
    if len(thresholds) <= 1:
        return F.lit(thresholds[0] if thresholds else None)
    lower = thresholds[: len(thresholds) // 2]
    upper = thresholds[len(thresholds) // 2 :]
    return F.when(value <= lower[-1], _next_threshold(value, lower)).otherwise(
        _next_threshold(value, upper)
    )


def rank_predictors(contacts: DataFrame) -> DataFrame:
    """Rank the features by their mutual information with the deposit label."""
    scores = mutual_information(
        contacts, deposited(), CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
    )
    # Round so that floating-point summation order cannot break ties between equally informative features.
    sort_order = [F.round("information_bits", 9).desc(), "feature"]
    ranked = top_rows(
        scores,
        sort_order,
        len(CATEGORICAL_COLUMNS) + len(NUMERIC_COLUMNS),
        "feature_rank",
    )
    return ranked.select(*scores.columns, "feature_rank")


def predict_deposits(contacts: DataFrame) -> tuple[DataFrame, ClassificationMetrics]:
    """Train a classifier and return each call's deposit ``probability``, plus metrics on the held-out test set."""
    examples = contacts.withColumn(
        "split_name", split_name(deposited(), F.col("contact_id"))
    )
    classifier = train(
        examples.where(F.col("split_name") == "train"),
        deposited(),
        NUMERIC_COLUMNS,
        CATEGORICAL_COLUMNS,
    )
    predictions = classifier.predict(examples)
    metrics = evaluate(predictions.where(F.col("split_name") == "test"), deposited())
    predicted_label = (F.col("probability") >= 0.5).alias("predicted_deposit")
    return (
        predictions.select("contact_id", "split_name", "probability", predicted_label),
        metrics,
    )
