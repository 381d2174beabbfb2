"""Schemas, join keys and ``final_result`` predicates for the education tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COURSE_KEY = ["code_module", "code_presentation"]
ENROLMENT_KEY = ["id_student", *COURSE_KEY]

_COURSE_COLUMNS = "code_module string, code_presentation string"

SCHEMAS = {
    "courses": _COURSE_COLUMNS,
    "assessments": f"id_assessment bigint, {_COURSE_COLUMNS}, assessment_type string, due_day int",
    "student_info": (
        f"id_student bigint, {_COURSE_COLUMNS}, age_band string, highest_education string, "
        "num_of_prev_attempts int, final_result string"
    ),
    "student_registration": f"id_student bigint, {_COURSE_COLUMNS}, date_registration int",
    "student_assessment": "id_assessment bigint, id_student bigint, date_submitted int, score int",
    "vle_activity": (
        f"id_student bigint, {_COURSE_COLUMNS}, id_site bigint, activity_type string, activity_day int, "
        "sum_click int"
    ),
}


def has_passed() -> Column:
    return F.col("final_result").isin("Pass", "Distinction")


def has_dropped_out() -> Column:
    return F.col("final_result").isin("Fail", "Withdrawn")
