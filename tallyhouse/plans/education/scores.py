"""Score aggregations per student, assessment, course and module.

Scores are attributed to courses in one of two ways. *By registration*, a score counts in every course the student
registered for, once per registration. *By assessment*, it counts only in the course the assessment belongs to.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import share, total, weighted_mean
from tallyhouse.functions.numbers import percent
from tallyhouse.operators.groups import join_groups, with_group_aggregates
from tallyhouse.operators.quantiles import quantiles, value_counts
from tallyhouse.operators.skew import join_lookup
from tallyhouse.plans.education.schemas import COURSE_KEY, ENROLMENT_KEY, has_passed
from tallyhouse.scratch import checkpoint

# Compare student means as decimals so sums are order-independent. With doubles, the mean of identical student
# means could fall slightly below their shared value. The margin allows for rounding to 18 decimal places.
_MEAN_DECIMAL_TYPE = "decimal(29,18)"
_ROUNDING_MARGIN = Decimal("2e-18")


def _score_aggregates() -> list[Column]:
    return [
        F.count("*").alias("submission_count"),
        F.count("score").alias("score_count"),
        F.sum("score").alias("score_sum"),
    ]


def _pooled_mean(weight: Column | int = 1) -> Column:
    return F.try_divide(
        F.sum(F.col("score_sum").cast("double") * weight),
        F.sum(F.col("score_count") * weight),
    )


def compute_student_averages(submissions: DataFrame) -> DataFrame:
    """Compute the submission count and mean score per student."""
    return submissions.groupBy("id_student").agg(
        F.count("*").alias("submission_count"), F.avg("score").alias("average_score")
    )


def find_hard_assessments(
    submissions: DataFrame, pass_mark: int = 50, threshold_pct: float = 80
) -> DataFrame:
    """Return assessments where strictly more than ``threshold_pct`` percent of submissions are below ``pass_mark``."""
    return (
        submissions.groupBy("id_assessment")
        .agg(
            F.count_if(F.col("score") < pass_mark).alias("not_passed"),
            F.count("*").alias("submission_count"),
        )
        .withColumn(
            "not_passed_percentage",
            percent(F.col("not_passed"), F.col("submission_count")),
        )
        .where(F.col("not_passed_percentage") > threshold_pct)
    )


def _aggregate_scores_by_registration(
    submissions: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Return score aggregates per student and course. Both sides are pre-aggregated to avoid join fan-out."""
    registration_counts = registrations.groupBy(*ENROLMENT_KEY).agg(
        F.count("*").alias("registrations")
    )
    student_scores = submissions.groupBy("id_student").agg(*_score_aggregates())
    exact_mean = F.try_divide(
        F.col("score_sum").cast("decimal(20,0)"), F.col("score_count")
    ).cast(_MEAN_DECIMAL_TYPE)
    return registration_counts.join(student_scores, "id_student").withColumns(
        {
            "stud_avg_score": F.try_divide("score_sum", "score_count"),
            "exact_mean": exact_mean,
        }
    )


def compute_student_course_means(
    submissions: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Compute the mean score per student and course, attributed by registration."""
    return _aggregate_scores_by_registration(submissions, registrations).select(
        *COURSE_KEY, "id_student", "stud_avg_score"
    )


def compute_course_means(submissions: DataFrame, registrations: DataFrame) -> DataFrame:
    """Compute the pooled mean score and the mean of student means per course, attributed by registration."""
    return (
        _aggregate_scores_by_registration(submissions, registrations)
        .groupBy(*COURSE_KEY)
        .agg(
            _pooled_mean(F.col("registrations")).alias("avg_score"),
            F.avg("exact_mean").cast("double").alias("course_avg_score"),
            F.count("exact_mean").alias("scored_students"),
        )
    )


def find_students_above_course_mean(
    submissions: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Return students whose mean is strictly above their course's mean of student means, attributed by registration."""
    student_scores = checkpoint(
        _aggregate_scores_by_registration(submissions, registrations).where(
            F.col("score_count") > 0
        )
    )
    return (
        with_group_aggregates(
            student_scores,
            COURSE_KEY,
            course_mean=F.avg("exact_mean").cast(_MEAN_DECIMAL_TYPE),
        )
        .where(F.col("exact_mean") - F.col("course_mean") > F.lit(_ROUNDING_MARGIN))
        .select(
            *COURSE_KEY,
            "id_student",
            "stud_avg_score",
            F.col("course_mean").cast("double").alias("course_avg_score")
        )
    )


def find_scores_above_module_mean(
    submissions: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Return scores strictly above the module mean, attributed by registration."""
    module_means = (
        _aggregate_scores_by_registration(submissions, registrations)
        .groupBy("code_module")
        .agg(_pooled_mean(F.col("registrations")).alias("avg_score"))
    )
    return (
        join_lookup(
            submissions,
            join_groups(registrations, module_means, ["code_module"]),
            "id_student",
        )
        .where(F.col("score") > F.col("avg_score"))
        .select("id_student", "code_module", "score", "avg_score")
    )


def summarize_module_scores(
    submissions: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Compute the count, mean and exact median of scores per module, attributed by assessment."""
    score_counts = value_counts(
        join_lookup(submissions, assessments, "id_assessment"), "score", ["code_module"]
    )
    agg_exprs = [
        F.sum("count").alias("score_count"),
        weighted_mean(F.col("value"), F.col("count")).alias("avg_score"),
    ]
    summary = quantiles(score_counts, {"median_score": 0.5}, ["code_module"], agg_exprs)
    return (
        assessments.select("code_module")
        .distinct()
        .join(summary, "code_module", "left")
        .fillna(0, ["score_count"])
    )


def aggregate_scores_by_enrolment(
    submissions: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Compute the submission count, score count and score sum per student and course, attributed by assessment."""
    return (
        join_lookup(submissions, assessments, "id_assessment")
        .groupBy(*ENROLMENT_KEY)
        .agg(*_score_aggregates())
    )


def compute_passed_students_mean(
    enrolments: DataFrame, submissions: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Compute the mean score of students who passed, per course and overall.

    Scores are attributed by assessment. The overall row has a null course key.
    """
    passed_enrolments = aggregate_scores_by_enrolment(submissions, assessments).join(
        enrolments.where(has_passed()), ENROLMENT_KEY
    )
    sum_cols = ["submission_count", "score_count", "score_sum"]
    per_course = passed_enrolments.groupBy(*COURSE_KEY).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    overall = per_course.agg(*(total(name).alias(name) for name in sum_cols))
    return per_course.unionByName(overall, allowMissingColumns=True).select(
        *COURSE_KEY,
        "submission_count",
        F.try_divide("score_sum", "score_count").alias("avg_score")
    )


def summarize_results_by(
    group_col: str,
    enrolments: DataFrame,
    submissions: DataFrame,
    assessments: DataFrame,
) -> DataFrame:
    """Group enrolments by ``group_col`` and compute the pass rate and mean score, attributed by assessment."""
    return (
        enrolments.join(
            aggregate_scores_by_enrolment(submissions, assessments),
            ENROLMENT_KEY,
            "left",
        )
        .groupBy(group_col)
        .agg(
            F.count("*").alias("enrolments"),
            share(has_passed()).alias("pass_rate"),
            total("score_count").alias("score_count"),
            _pooled_mean().alias("avg_score"),
        )
    )
