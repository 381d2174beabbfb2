import pytest

from tallyhouse.plans.education import (
    activity,
    enrolment,
    queries,
    scores,
    sql,
    submissions,
)
from tallyhouse.plans.education.loading import load_datasets, build_load_summary
from tallyhouse.plans.education.schemas import SCHEMAS
from tallyhouse.sources.catalog import register_views
from tallyhouse.sources.tables import read_table
from tests.support.compare import assert_rows


def table(spark, name: str, *rows: tuple):
    return spark.createDataFrame(list(rows), SCHEMAS[name])


def test_equal_student_means_do_not_exceed_course_mean(spark):
    students = range(30)
    submission_rows = [
        (1, student, 0, score)
        for student in students
        for score in (1, 0, 0, 0, 0, 0, 0)
    ]
    registration_rows = [
        (student, "AAA", f"size {size}", 0)
        for size in students
        for student in students[:size]
    ]
    tables = table(spark, "student_assessment", *submission_rows), table(
        spark, "student_registration", *registration_rows
    )
    assert_rows(scores.find_students_above_course_mean(*tables), [])


def test_duplicate_registration_affects_only_pooled_mean(spark):
    submissions_df = table(
        spark, "student_assessment", (1, 1, 0, 90), (1, 2, 0, 30), (1, 3, 0, None)
    )
    registrations_df = table(
        spark,
        "student_registration",
        *((student, "AAA", "T", 0) for student in (1, 1, 2, 3)),
    )
    assert_rows(
        scores.compute_course_means(submissions_df, registrations_df),
        [("AAA", "T", 70.0, 60.0, 2)],
    )


def test_thresholds_are_strict(spark):
    results = {"half": ["Pass", "Fail"], "most": ["Pass", "Distinction", "FAIL"]}
    rows = [
        (student, course, "T", None, None, 0, result)
        for course in results
        for student, result in enumerate(results[course])
    ]
    enrolments_df = table(spark, "student_info", *rows)
    assert_rows(
        enrolment.find_high_pass_courses(enrolments_df), [("most", "T", 2, 3, 200 / 3)]
    )
    expected = [("half", "T", 2, 1, 50.0), ("most", "T", 3, None, None)]
    assert_rows(enrolment.compute_dropout_rates(enrolments_df), expected, ordered=True)

    assessment_scores = {1: [49] * 4 + [None], 2: [49] * 5 + [50]}
    submissions_df = table(
        spark,
        "student_assessment",
        *(
            (assessment, 1, 0, score)
            for assessment in assessment_scores
            for score in assessment_scores[assessment]
        ),
    )
    assert_rows(scores.find_hard_assessments(submissions_df), [(2, 5, 6, 500 / 6)])


@pytest.fixture
def course(spark):
    """Return a course's enrolments, submissions and assessments, plus one submission for another course."""
    students = {
        1: ("young", "Distinction"),
        2: ("young", "Fail"),
        3: (None, "Distinction"),
        4: ("young", "Pass"),
    }
    submission_rows = [
        (10, 1, 8, 90),
        (10, 1, None, 70),
        (10, 2, 15, 20),
        (10, 4, 10, None),
        (11, 4, 3, 50),
        (20, 1, 9, 0),
    ]
    assessment_rows = [
        (10, "AAA", "T", "essay", 10),
        (11, "AAA", "T", "exam", None),
        (20, "BBB", "T", "quiz", 5),
    ]
    return (
        table(
            spark,
            "student_info",
            *(
                (student, "AAA", "T", age, None, 0, result)
                for student, (age, result) in students.items()
            ),
        ),
        table(spark, "student_assessment", *submission_rows),
        table(spark, "assessments", *assessment_rows),
    )


def test_finds_distinctions_without_dated_submission(course):
    expected = [(1, "AAA", "T", 10, 70), (3, "AAA", "T", None, None)]
    assert_rows(submissions.find_distinctions_without_submission(*course[:2]), expected)


def test_summarizes_submission_delays(course):
    expected = [
        ("AAA", "T", "essay", 1, 1, 1, 1.0, 0.0, 5),
        ("BBB", "T", "quiz", 0, 0, 1, 4.0, 4.0, 4),
    ]
    assert_rows(submissions.summarize_submission_delays(*course[1:]), expected)


def test_summarizes_results_by_age_band(course):
    assert_rows(
        scores.summarize_results_by("age_band", *course),
        [("young", 3, 2 / 3, 4, 57.5), (None, 1, 1.0, 0, None)],
    )


def test_computes_mean_score_of_passed_students(course):
    assert_rows(
        scores.compute_passed_students_mean(*course),
        [("AAA", "T", 4, 70.0), (None, None, 4, 70.0)],
    )


def test_joining_visits_and_submissions_does_not_fan_out(spark, course):
    visit_rows = [
        (1, "AAA", 1, 3),
        (1, "AAA", 1, 4),
        (1, "AAA", 2, None),
        (1, "BBB", 1, 99),
        (2, "AAA", None, None),
    ]
    visits_df = table(
        spark,
        "vle_activity",
        *(
            (student, module, "T", 1, "page", *visit)
            for student, module, *visit in visit_rows
        ),
    )
    expected = [
        ("AAA", "T", "Distinction", 2, 1, 7, 3.5, 1.0, 2, 80.0),
        ("AAA", "T", "Fail", 1, 1, 0, 0.0, 0.0, 1, 20.0),
        ("AAA", "T", "Pass", 1, 0, 0, 0.0, 0.0, 2, 50.0),
    ]
    assert_rows(
        activity.build_engagement_report(course[0], visits_df, *course[1:]), expected
    )


def test_dense_ranks_are_sorted_by_score_desc_nulls_last(spark, sample_dir):
    actual_scores = [
        row.score for row in queries.score_dense_ranks(spark, sample_dir).collect()
    ]
    assert actual_scores == sorted(
        actual_scores, key=lambda score: (score is None, -(score or 0))
    )


def test_adds_derived_score_arrays(spark):
    df = spark.createDataFrame([([10, 9, 4],), ([],)], "scores array<int>")
    assert_rows(
        submissions.with_derived_score_arrays(df),
        [([10, 9, 4], [9, 4, 10], [100, 16], ["4", "9", "10"]), ([],) * 4],
    )


def test_load_registers_views_and_reports_missing_files(spark, tmp_path, caplog):
    csv_text = 'code_module,code_presentation,id_student,date_registration,extra\nAAA,"",7,,x\nAAA,T,7,-3,\n'
    (tmp_path / "student_registration.csv").write_text(csv_text)
    summary = build_load_summary(spark, load_datasets(spark, str(tmp_path)))
    expected_missing = [
        (name, False, None, None, None, None)
        for name in SCHEMAS
        if name != "student_registration"
    ]
    assert_rows(
        summary, [("student_registration", True, 2, 4, 2, 1), *expected_missing]
    )
    assert_rows(
        spark.sql("SELECT sum(date_registration) FROM student_registration"), [(-3,)]
    )
    assert "no file for courses" in caplog.text


def test_load_raises_on_malformed_record(spark, tmp_path):
    (tmp_path / "student_assessment.csv").write_text(
        "id_assessment,id_student,date_submitted,score\n1,2,3,high\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        load_datasets(spark, str(tmp_path))


def test_sql_over_views_matches_dataframe_query(spark, sample_dir):
    register_views(
        {
            name: read_table(spark, sample_dir, name)
            for name in ("student_assessment", "student_registration")
        }
    )
    register_views({"student_means": spark.sql(sql.STUDENT_COURSE_MEANS)})
    expected_df = spark.sql("""
        WITH courses AS (
            SELECT code_module, code_presentation, avg(stud_avg_score) AS bar FROM student_means GROUP BY ALL
        )
        SELECT * FROM student_means JOIN courses USING (code_module, code_presentation) WHERE stud_avg_score > bar
        """)
    assert_rows(queries.above_course_mean(spark, sample_dir), expected_df.collect())
