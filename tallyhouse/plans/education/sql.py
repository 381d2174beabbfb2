"""DuckDB reference SQL for the education queries."""

COURSE_ENROLMENT = """
SELECT code_module, code_presentation, count(*) FILTER (registered) AS num_students,
       count(*) FILTER (NOT registered) AS enrolled_count
FROM (SELECT code_module, code_presentation, true AS registered FROM student_registration
      UNION ALL SELECT code_module, code_presentation, false FROM student_info)
GROUP BY ALL
"""

HIGH_PASS_COURSES = """
SELECT code_module, code_presentation, count(*) FILTER (final_result IN ('Pass', 'Distinction')) AS passed_students,
       count(*) AS total_students, 100 * passed_students / total_students AS pass_percentage
FROM student_info GROUP BY 1, 2 HAVING 2 * passed_students > total_students
"""

COURSE_DROPOUT_RATE = """
SELECT code_module, code_presentation, count(*) AS total_students,
       nullif(count(*) FILTER (final_result IN ('Fail', 'Withdrawn')), 0) AS dropouts,
       100 * dropouts / total_students AS dropout_rate
FROM student_info GROUP BY 1, 2 ORDER BY dropout_rate DESC NULLS LAST
"""

REPEAT_STUDENTS = """
SELECT id_student, code_module, code_presentation, num_of_prev_attempts FROM student_info
WHERE num_of_prev_attempts > 0
"""

FAILED_OR_WITHDRAWN_STUDENTS = (
    "SELECT * FROM student_info WHERE final_result IN ('Fail', 'Withdrawn')"
)

LATE_REGISTRATIONS = """
SELECT code_module, code_presentation, id_student FROM student_registration WHERE date_registration > 0
"""

ENROLMENT_ROWS_STACKED = """
SELECT 'student_info' AS origin, * FROM student_info
UNION ALL BY NAME SELECT 'student_registration' AS origin, * FROM student_registration
"""

MODULE_ASSESSMENTS = "SELECT * FROM assessments WHERE code_module = 'AAA'"

STUDENT_RECORD = "SELECT * FROM student_assessment WHERE id_student = 11391"

STUDENT_AVERAGE_SCORE = """
SELECT id_student, count(*) AS submission_count, avg(score) AS average_score FROM student_assessment GROUP BY ALL
"""

HARD_ASSESSMENTS = """
SELECT id_assessment, count(*) FILTER (score < 50) AS not_passed, count(*) AS submission_count,
       100 * not_passed / submission_count AS not_passed_percentage
FROM student_assessment GROUP BY 1 HAVING 5 * not_passed > 4 * submission_count
"""

TOP_SCORERS = "SELECT * FROM student_assessment QUALIFY score = max(score) OVER (PARTITION BY id_assessment)"

ABOVE_ASSESSMENT_MEAN = """
SELECT id_student, id_assessment, score, avg(score) OVER (PARTITION BY id_assessment) AS avg_score
FROM student_assessment QUALIFY score > avg_score
"""

ABOVE_MODULE_MEAN = """
SELECT id_student, code_module, score, avg(score) OVER (PARTITION BY code_module) AS avg_score
FROM student_assessment JOIN student_registration USING (id_student) QUALIFY score > avg_score
"""

STUDENT_COURSE_MEANS = """
SELECT code_module, code_presentation, id_student, avg(score) AS stud_avg_score
FROM student_assessment JOIN student_registration USING (id_student) GROUP BY ALL
"""

COURSE_MEAN_SCORES = f"""
SELECT * FROM (SELECT code_module, code_presentation, avg(score) AS avg_score
               FROM student_assessment JOIN student_registration USING (id_student) GROUP BY ALL)
NATURAL JOIN (SELECT code_module, code_presentation, avg(stud_avg_score) AS course_avg_score,
                     count(stud_avg_score) AS scored_students
              FROM ({STUDENT_COURSE_MEANS}) GROUP BY ALL)
"""

ABOVE_COURSE_MEAN = f"""
SELECT *, favg(stud_avg_score) OVER (PARTITION BY code_module, code_presentation) AS course_avg_score
FROM ({STUDENT_COURSE_MEANS}) QUALIFY stud_avg_score > course_avg_score + 1e-12
"""

MODULE_SCORE_SUMMARY = """
SELECT code_module, count(score) AS score_count, avg(score) AS avg_score, median(score) AS median_score
FROM assessments LEFT JOIN student_assessment USING (id_assessment) GROUP BY ALL
"""

PASSED_STUDENTS_MEAN = """
SELECT code_module, code_presentation, count(*) AS submission_count, avg(score) AS avg_score
FROM student_assessment JOIN assessments USING (id_assessment)
JOIN student_info USING (id_student, code_module, code_presentation)
WHERE final_result IN ('Pass', 'Distinction') GROUP BY GROUPING SETS ((code_module, code_presentation), ())
"""

RESULTS_BY_AGE_BAND = """
WITH scores AS (
    SELECT age_band, score FROM student_assessment JOIN assessments USING (id_assessment)
    JOIN student_info USING (id_student, code_module, code_presentation)
)
SELECT age_band, count(*) AS enrolments,
       count(*) FILTER (final_result IN ('Pass', 'Distinction')) / count(*) AS pass_rate,
       (SELECT count(score) FROM scores s WHERE s.age_band IS NOT DISTINCT FROM i.age_band) AS score_count,
       (SELECT avg(score) FROM scores s WHERE s.age_band IS NOT DISTINCT FROM i.age_band) AS avg_score
FROM student_info i GROUP BY age_band
"""

DISTINCTION_WITHOUT_SUBMISSION = """
SELECT id_student, code_module, code_presentation, id_assessment, score
FROM student_info LEFT JOIN student_assessment USING (id_student)
WHERE final_result = 'Distinction' AND date_submitted IS NULL
"""

RESUBMISSION_PAIRS = """
SELECT id_assessment, id_student, a.date_submitted AS date_a, a.score AS score_a,
       b.date_submitted AS date_b, b.score AS score_b
FROM student_assessment a JOIN student_assessment b USING (id_assessment, id_student) WHERE date_a <> date_b
"""

RESUBMISSION_COUNTS = """
SELECT id_assessment, id_student, count(date_submitted) AS submission_count
FROM student_assessment GROUP BY ALL HAVING submission_count > 1
"""

SUBMISSION_DELAY_PATTERNS = """
SELECT code_module, code_presentation, assessment_type, count(*) FILTER (delay < 0) AS early_count,
       count(*) FILTER (delay = 0) AS on_day_count, count(*) FILTER (delay > 0) AS late_count,
       avg(delay) AS avg_delay_days, median(delay) AS median_delay_days, max(delay) AS max_delay_days
FROM (SELECT *, date_submitted::BIGINT - due_day AS delay
      FROM student_assessment JOIN assessments USING (id_assessment))
WHERE delay IS NOT NULL GROUP BY ALL
"""

TOP_VLE_ACTIVITY = """
SELECT code_module, activity_type, count(*) AS activity_count FROM vle_activity GROUP BY ALL
ORDER BY activity_count DESC, code_module, activity_type NULLS LAST LIMIT 1
"""

STUDENT_CLICK_TOTALS = """
SELECT id_student, count(*) AS visit_count, coalesce(sum(sum_click), 0)::BIGINT AS total_clicks
FROM vle_activity GROUP BY ALL
"""

STUDENTS_ACTIVE_IN_BOTH = "SELECT id_student FROM student_assessment INTERSECT SELECT id_student FROM vle_activity"

SCORE_DENSE_RANKS = """
SELECT *, CASE WHEN score IS NOT NULL THEN dense_rank() OVER (ORDER BY score DESC NULLS LAST) END AS score_rank
FROM student_assessment
"""

COURSE_ENGAGEMENT_REPORT = """
SELECT code_module, code_presentation, final_result, count(*) AS enrolments,
       count(*) FILTER (visits > 0) AS active_enrolments, sum(clicks)::BIGINT AS total_clicks,
       median(clicks::DOUBLE) AS median_clicks, avg(active_days) AS avg_active_days,
       sum(submissions)::BIGINT AS submission_count, sum(score_sum) / nullif(sum(scores), 0) AS avg_score
FROM student_info e,
LATERAL (SELECT count(*) AS visits, coalesce(sum(sum_click), 0) AS clicks, count(DISTINCT activity_day) AS active_days
         FROM vle_activity v WHERE v.id_student = e.id_student AND v.code_module = e.code_module
                               AND v.code_presentation = e.code_presentation),
LATERAL (SELECT count(*) AS submissions, count(score) AS scores, sum(score) AS score_sum
         FROM student_assessment s JOIN assessments a USING (id_assessment)
         WHERE s.id_student = e.id_student AND a.code_module = e.code_module
           AND a.code_presentation = e.code_presentation)
GROUP BY code_module, code_presentation, final_result
"""
