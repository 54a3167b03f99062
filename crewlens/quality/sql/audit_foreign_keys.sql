-- uses: employees
WITH numbers AS (
    SELECT 'stg_survey_raw' AS table_name, employee_number FROM stg_survey_raw
    UNION ALL SELECT 'pulse_responses', employee_number FROM pulse_responses
    UNION ALL SELECT 'legacy_movement', employee_number FROM legacy_movement
    UNION ALL SELECT 'legacy_satisfaction', employee_number FROM legacy_satisfaction
),
unmatched AS (
    SELECT table_name, 'employee_number' AS column_name, employee_number AS missing_value
    FROM numbers ANTI JOIN employees USING (employee_number)
    UNION ALL
    SELECT 'legacy_movement', 'job_role_id', job_role_id
    FROM legacy_movement ANTI JOIN legacy_job_role USING (job_role_id)
    UNION ALL
    SELECT 'legacy_movement', 'department_id', department_id
    FROM legacy_movement ANTI JOIN legacy_department USING (department_id)
)
SELECT *, count(*) AS row_count FROM unmatched WHERE missing_value IS NOT NULL GROUP BY ALL
