"""Course enrolment counts, outcome rates and registration filters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import percent
from tallyhouse.operators.groups import union_by_name
from tallyhouse.plans.education.schemas import (
    COURSE_KEY,
    ENROLMENT_KEY,
    has_dropped_out,
    has_passed,
)


def count_course_enrolments(
    registrations: DataFrame, enrolments: DataFrame
) -> DataFrame:
    """Count registrations and enrolments for each course present in either input."""
    registration_counts = registrations.groupBy(*COURSE_KEY).agg(
        F.count("*").alias("num_students")
    )
    enrolment_counts = enrolments.groupBy(*COURSE_KEY).agg(
        F.count("*").alias("enrolled_count")
    )
    return registration_counts.join(enrolment_counts, COURSE_KEY, "full").fillna(0)


def find_high_pass_courses(
    enrolments: DataFrame, threshold_pct: float = 50
) -> DataFrame:
    """Return courses with a pass percentage strictly above ``threshold_pct``."""
    return (
        enrolments.groupBy(*COURSE_KEY)
        .agg(
            F.count_if(has_passed()).alias("passed_students"),
            F.count("*").alias("total_students"),
        )
        .withColumn(
            "pass_percentage",
            percent(F.col("passed_students"), F.col("total_students")),
        )
        .where(F.col("pass_percentage") > threshold_pct)
    )


def compute_dropout_rates(enrolments: DataFrame) -> DataFrame:
    """Compute the percentage of students who failed or withdrew per course, sorted descending; null if none did."""
    return (
        enrolments.groupBy(*COURSE_KEY)
        .agg(
            F.count("*").alias("total_students"),
            F.nullifzero(F.count_if(has_dropped_out())).alias("dropouts"),
        )
        .withColumn("dropout_rate", percent(F.col("dropouts"), F.col("total_students")))
        .orderBy(F.desc_nulls_last("dropout_rate"), *COURSE_KEY)
    )


def filter_repeat_students(enrolments: DataFrame) -> DataFrame:
    """Return enrolments of students who have attempted the module before."""
    return enrolments.where(F.col("num_of_prev_attempts") > 0).select(
        *ENROLMENT_KEY, "num_of_prev_attempts"
    )


def filter_late_registrations(registrations: DataFrame) -> DataFrame:
    """Return registrations made after the course start (day 0)."""
    return registrations.where(F.col("date_registration") > 0).select(
        *COURSE_KEY, "id_student"
    )


def union_with_origin(**tables: DataFrame) -> DataFrame:
    """Union the tables by column name, adding an ``origin`` column with each row's source table name."""
    return union_by_name(
        df.select(F.lit(name).alias("origin"), "*") for name, df in tables.items()
    )
