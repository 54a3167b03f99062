SELECT *, row_count - distinct_rows AS duplicate_rows
FROM (
    SELECT 'stg_employee_raw' AS table_name, count(*) AS row_count,
           count(DISTINCT t) AS distinct_rows
    FROM stg_employee_raw AS t
    UNION ALL SELECT 'stg_survey_raw', count(*), count(DISTINCT t) FROM stg_survey_raw AS t
    UNION ALL SELECT 'employee_updates', count(*), count(DISTINCT t) FROM employee_updates AS t
    UNION ALL SELECT 'pulse_responses', count(*), count(DISTINCT t) FROM pulse_responses AS t
)
