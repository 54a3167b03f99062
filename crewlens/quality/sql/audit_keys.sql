WITH numbers AS (
    SELECT 'stg_employee_raw' AS table_name, employee_number FROM stg_employee_raw
    UNION ALL SELECT 'stg_survey_raw', employee_number FROM stg_survey_raw
    UNION ALL SELECT 'legacy_movement', employee_number FROM legacy_movement
    UNION ALL SELECT 'legacy_satisfaction', employee_number FROM legacy_satisfaction
)
SELECT *, if(employee_number IS NULL, 'null_key', 'repeated_key') AS problem, count(*) AS row_count
FROM numbers
GROUP BY table_name, employee_number
HAVING employee_number IS NULL OR count(*) > 1
