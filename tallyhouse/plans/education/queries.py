"""Education queries over the tables in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.groups import (
    filter_above_group_mean,
    common_keys,
    filter_at_group_max,
)
from tallyhouse.operators.ranking import with_dense_rank
from tallyhouse.plans.education import activity, enrolment, scores, submissions
from tallyhouse.plans.education.schemas import has_dropped_out
from tallyhouse.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def course_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations and enrolments per course."""
    return enrolment.count_course_enrolments(
        *read_tables(spark, data_dir, "student_registration", "student_info")
    )


def high_pass_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return courses with a pass rate above 50%."""
    return enrolment.find_high_pass_courses(read_table(spark, data_dir, "student_info"))


def course_dropout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of students who failed or withdrew per course, sorted descending."""
    return enrolment.compute_dropout_rates(read_table(spark, data_dir, "student_info"))


def repeat_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrolments of students who have attempted the module before."""
    return enrolment.filter_repeat_students(read_table(spark, data_dir, "student_info"))


def failed_or_withdrawn_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full enrolment records of students who failed or withdrew."""
    return read_table(spark, data_dir, "student_info").where(has_dropped_out())


def late_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registrations made after the course start."""
    return enrolment.filter_late_registrations(
        read_table(spark, data_dir, "student_registration")
    )


def enrolment_rows_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union enrolments and registrations by column name."""
    enrolments, registrations = read_tables(
        spark, data_dir, "student_info", "student_registration"
    )
    return enrolment.union_with_origin(
        student_info=enrolments, student_registration=registrations
    )


def module_assessments(
    spark: SparkSession, data_dir: str, module: str = "AAA"
) -> DataFrame:
    """Return all assessments for the given module."""
    return read_table(spark, data_dir, "assessments").where(
        F.col("code_module") == module
    )


def student_record(
    spark: SparkSession, data_dir: str, student: int = 11391
) -> DataFrame:
    """Return all submissions for the given student."""
    return read_table(spark, data_dir, "student_assessment").where(
        F.col("id_student") == student
    )


def student_average_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the submission count and mean score per student."""
    return scores.compute_student_averages(
        read_table(spark, data_dir, "student_assessment")
    )


def hard_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assessments where more than 80% of submissions scored below 50."""
    return scores.find_hard_assessments(
        read_table(spark, data_dir, "student_assessment")
    )


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring submissions per assessment, including ties."""
    return filter_at_group_max(
        read_table(spark, data_dir, "student_assessment"), ["id_assessment"], "score"
    )


def score_dense_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all submissions with a global dense rank by score, highest score first."""
    ranked = with_dense_rank(
        read_table(spark, data_dir, "student_assessment"), "score", "score_rank"
    )
    # Include the IDs in the sort key so a frequent score can span partitions, avoiding skew.
    return ranked.orderBy(F.desc_nulls_last("score"), "id_student", "id_assessment")


def above_assessment_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submissions that scored above their assessment's mean."""
    submission_scores = read_table(spark, data_dir, "student_assessment").select(
        "id_student", "id_assessment", "score"
    )
    return filter_above_group_mean(
        submission_scores, ["id_assessment"], "score", mean="avg_score"
    )


def above_module_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores above the mean of a module the student is registered for."""
    return scores.find_scores_above_module_mean(
        *read_tables(spark, data_dir, "student_assessment", "student_registration")
    )


def student_course_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's overall mean score, with one row per registered course."""
    return scores.compute_student_course_means(
        *read_tables(spark, data_dir, "student_assessment", "student_registration")
    )


def course_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pooled mean score and the mean of student means per course."""
    return scores.compute_course_means(
        *read_tables(spark, data_dir, "student_assessment", "student_registration")
    )


def above_course_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students whose mean score exceeds their course's mean of student means."""
    return scores.find_students_above_course_mean(
        *read_tables(spark, data_dir, "student_assessment", "student_registration")
    )


def module_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact median score per module."""
    return scores.summarize_module_scores(
        *read_tables(spark, data_dir, "student_assessment", "assessments")
    )


def passed_students_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score of students who passed, per course and overall."""
    tables = read_tables(
        spark, data_dir, "student_info", "student_assessment", "assessments"
    )
    return scores.compute_passed_students_mean(*tables)


def results_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pass rate and mean score per age band."""
    tables = read_tables(
        spark, data_dir, "student_info", "student_assessment", "assessments"
    )
    return scores.summarize_results_by("age_band", *tables)


def distinction_without_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinctions where the student has no submissions or a submission with a null date."""
    return submissions.find_distinctions_without_submission(
        *read_tables(spark, data_dir, "student_info", "student_assessment")
    )


def resubmission_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of submissions with the same assessment and student but different dates."""
    return submissions.find_resubmission_pairs(
        read_table(spark, data_dir, "student_assessment")
    )


def resubmission_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submissions for each (assessment, student) pair with more than one dated submission."""
    return submissions.count_resubmissions(
        read_table(spark, data_dir, "student_assessment")
    )


def submission_delay_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize submission delays relative to the due date, per course and assessment type."""
    return submissions.summarize_submission_delays(
        *read_tables(spark, data_dir, "student_assessment", "assessments")
    )


def top_vle_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (module, activity type) pair with the most visits."""
    return activity.get_top_activity(read_table(spark, data_dir, "vle_activity"))


def student_click_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the VLE visit count and total clicks per student."""
    return activity.compute_click_totals(read_table(spark, data_dir, "vle_activity"))


def course_engagement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity, submission and score metrics for enrolled students by course and final result."""
    tables = read_tables(
        spark,
        data_dir,
        "student_info",
        "vle_activity",
        "student_assessment",
        "assessments",
    )
    return activity.build_engagement_report(*tables)


def students_active_in_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students with both submissions and VLE activity."""
    return common_keys(
        *read_tables(spark, data_dir, "student_assessment", "vle_activity"),
        ["id_student"]
    )


def dropout_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each enrolment's probability of failure or withdrawal and log the test metrics."""
    predictions, metrics = activity.predict_dropout(
        *read_tables(spark, data_dir, "student_info", "vle_activity")
    )
    log.info("Dropout model on the test rows: %s", metrics)
    return predictions
