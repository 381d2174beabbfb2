"""Virtual learning environment (VLE) engagement metrics and dropout prediction from early activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import total
from tallyhouse.operators.classification import (
    ClassificationMetrics,
    evaluate,
    split_name,
    train,
)
from tallyhouse.operators.groups import join_groups
from tallyhouse.operators.quantiles import quantiles, value_counts
from tallyhouse.plans.education.schemas import (
    COURSE_KEY,
    ENROLMENT_KEY,
    has_dropped_out,
    has_passed,
)
from tallyhouse.plans.education.scores import aggregate_scores_by_enrolment
from tallyhouse.scratch import checkpoint

EARLY_DAYS = 30

_NUMERIC_FEATURES = ["early_clicks", "num_of_prev_attempts"]
_CATEGORICAL_FEATURES = [*COURSE_KEY, "age_band", "highest_education"]


def get_top_activity(visits: DataFrame) -> DataFrame:
    """Return the single (module, activity type) pair with the most visits."""
    counts = visits.groupBy("code_module", "activity_type").agg(
        F.count("*").alias("activity_count")
    )
    return counts.orderBy(
        F.desc("activity_count"), "code_module", F.asc_nulls_last("activity_type")
    ).limit(1)


def compute_click_totals(visits: DataFrame) -> DataFrame:
    """Compute the visit count and total clicks for each student with at least one visit."""
    return visits.groupBy("id_student").agg(
        F.count("*").alias("visit_count"), total("sum_click").alias("total_clicks")
    )


def build_engagement_report(
    enrolments: DataFrame,
    visits: DataFrame,
    submissions: DataFrame,
    assessments: DataFrame,
) -> DataFrame:
    """Aggregate activity, submission and score metrics by course and final result.

    Visits and submissions are each pre-aggregated to one row per enrolment to avoid join fan-out.
    """
    activity = visits.groupBy(*ENROLMENT_KEY).agg(
        total("sum_click").alias("clicks"),
        F.count_distinct("activity_day").alias("active_days"),
    )
    group_cols = [*COURSE_KEY, "final_result"]
    enrolment_metrics = checkpoint(
        enrolments.select("id_student", *group_cols)
        .join(activity, ENROLMENT_KEY, "left")
        .join(
            aggregate_scores_by_enrolment(submissions, assessments),
            ENROLMENT_KEY,
            "left",
        )
    )
    group_metrics = enrolment_metrics.groupBy(*group_cols).agg(
        F.count("*").alias("enrolments"),
        F.count("clicks").alias("active_enrolments"),
        total("clicks").alias("total_clicks"),
        (total("active_days") / F.count("*")).alias("avg_active_days"),
        total("submission_count").alias("submission_count"),
        F.try_divide(F.sum("score_sum"), F.sum("score_count")).alias("avg_score"),
    )
    medians = quantiles(
        value_counts(enrolment_metrics, F.coalesce("clicks", F.lit(0)), group_cols),
        {"median_clicks": 0.5},
        group_cols,
    )
    return join_groups(group_metrics, medians, group_cols).select(
        *group_cols,
        *("enrolments", "active_enrolments", "total_clicks", "median_clicks"),
        *("avg_active_days", "submission_count", "avg_score"),
    )


def predict_dropout(
    enrolments: DataFrame, visits: DataFrame, early_days: int = EARLY_DAYS
) -> tuple[DataFrame, ClassificationMetrics]:
    """Train a classifier and return each enrolment's ``probability`` of failure or withdrawal, plus test metrics.

    The train/test split is keyed on student to prevent leakage across a student's courses.
    """
    early_visits = visits.where(F.col("activity_day") <= early_days)
    early_clicks = early_visits.groupBy(*ENROLMENT_KEY).agg(
        F.sum("sum_click").alias("early_clicks")
    )
    label = F.when(has_dropped_out(), True).when(has_passed(), False)
    features_df = checkpoint(
        enrolments.join(early_clicks, ENROLMENT_KEY, "left")
        .fillna(0, ["early_clicks"])
        .withColumn("split_name", split_name(label, F.col("id_student")))
    )
    classifier = train(
        features_df.where(F.col("split_name") == "train"),
        label,
        _NUMERIC_FEATURES,
        _CATEGORICAL_FEATURES,
    )
    predictions = classifier.predict(features_df)
    metrics = evaluate(predictions.where(F.col("split_name") == "test"), label)
    return (
        predictions.select(*ENROLMENT_KEY, "split_name", "early_clicks", "probability"),
        metrics,
    )
