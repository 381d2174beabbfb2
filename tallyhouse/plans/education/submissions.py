"""Submission timing and resubmission analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import sum_if, weighted_mean
from tallyhouse.functions.nested import even_squares, rotate_left, sort_numeric_texts
from tallyhouse.operators.pairs import differing_pairs
from tallyhouse.operators.quantiles import quantiles, value_counts
from tallyhouse.operators.skew import join_lookup
from tallyhouse.plans.education.schemas import COURSE_KEY, ENROLMENT_KEY

_ASSESSMENT_STUDENT_KEY = ["id_assessment", "id_student"]


def count_resubmissions(submissions: DataFrame) -> DataFrame:
    """Count dated submissions for each (assessment, student) pair with more than one, including same-day repeats."""
    dated = submissions.where(F.col("date_submitted").isNotNull())
    return (
        dated.groupBy(*_ASSESSMENT_STUDENT_KEY)
        .agg(F.count("*").alias("submission_count"))
        .where(F.col("submission_count") > 1)
    )


def find_resubmission_pairs(submissions: DataFrame) -> DataFrame:
    """Return submission pairs with the same assessment and student but different dates, as both (a, b) and (b, a)."""
    pairs = differing_pairs(
        submissions.select(*_ASSESSMENT_STUDENT_KEY, "date_submitted", "score"),
        _ASSESSMENT_STUDENT_KEY,
        "date_submitted",
    )
    return pairs.select(
        *_ASSESSMENT_STUDENT_KEY,
        F.col("a.date_submitted").alias("date_a"),
        F.col("a.score").alias("score_a"),
        F.col("b.date_submitted").alias("date_b"),
        F.col("b.score").alias("score_b"),
    )


def find_distinctions_without_submission(
    enrolments: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Return distinctions of students with no submissions, plus distinctions joined to the student's undated ones."""
    distinctions = enrolments.where(F.col("final_result") == "Distinction").select(
        *ENROLMENT_KEY
    )
    undated = submissions.where(F.col("date_submitted").isNull()).select(
        "id_student", "id_assessment", "score"
    )
    never_submitted = distinctions.join(
        submissions.select("id_student").distinct(), "id_student", "left_anti"
    )
    return never_submitted.unionByName(
        join_lookup(undated, distinctions, "id_student"), allowMissingColumns=True
    )


def summarize_submission_delays(
    submissions: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Summarize days past the due date per course and assessment type. Early submissions have negative delays."""
    group_cols = [*COURSE_KEY, "assessment_type"]
    days_late = F.col("date_submitted").cast("bigint") - F.col("due_day")
    delay_counts = value_counts(
        join_lookup(submissions, assessments, "id_assessment"), days_late, group_cols
    )
    delay, count = F.col("value"), F.col("count")
    agg_exprs = [
        sum_if(delay < 0, count).alias("early_count"),
        sum_if(delay == 0, count).alias("on_day_count"),
        sum_if(delay > 0, count).alias("late_count"),
        weighted_mean(delay, count).alias("avg_delay_days"),
        F.max(delay).alias("max_delay_days"),
    ]
    summary = quantiles(delay_counts, {"median_delay_days": 0.5}, group_cols, agg_exprs)
    return summary.select(*summary.drop("max_delay_days").columns, "max_delay_days")


def with_derived_score_arrays(df: DataFrame) -> DataFrame:
    """Add arrays derived from ``scores``: ``rotated`` (left rotation), ``even_squares`` and ``sorted_texts``."""
    scores = F.col("scores")
    return df.withColumns(
        {
            "rotated": rotate_left(scores),
            "even_squares": even_squares(scores),
            "sorted_texts": sort_numeric_texts(scores.cast("array<string>")),
        }
    )
