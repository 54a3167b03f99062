-- uses: active, good_survey_lines
WITH loaded AS (
    SELECT 'BASELINE' AS survey_type, employee_number, DATE '2026-01-22' AS survey_date FROM active
    UNION ALL
    SELECT 'POST_PINGPONG', employee_number, datasurvey
    FROM good_survey_lines WHERE datasurvey IS NOT NULL
)
SELECT survey_type, count(*) AS row_count, count(DISTINCT employee_number) AS employee_count,
       min(survey_date) AS first_date, max(survey_date) AS last_date,
       (SELECT count(*) FROM active) - count(DISTINCT employee_number) FILTER (attrition_flag = 0)
           AS missing_active
FROM loaded JOIN profiles USING (employee_number)
GROUP BY survey_type
