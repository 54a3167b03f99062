-- The baseline of active employees, and every dated follow-up answer of a known employee.
-- uses: active
SELECT employee_number, DATE '2026-01-22' AS survey_date, environment_satisfaction,
       job_involvement, job_satisfaction, relationship_satisfaction, work_life_balance,
       'BASELINE' AS survey_type
FROM active
UNION ALL BY NAME
SELECT * RENAME (datasurvey AS survey_date), 'POST_PINGPONG' AS survey_type
FROM stg_survey_raw SEMI JOIN employees USING (employee_number)
WHERE datasurvey IS NOT NULL
