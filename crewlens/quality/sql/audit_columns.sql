WITH limits(column_name, length_limit) AS (VALUES
    ('attrition', 10), ('business_travel', 50), ('department', 100), ('education_field', 100),
    ('gender', 20), ('job_role', 100), ('marital_status', 50), ('over18', 5), ('over_time', 10)
),
texts AS (
    UNPIVOT (SELECT COLUMNS(*)::TEXT FROM stg_employee_raw)
    ON COLUMNS(*) INTO NAME column_name VALUE content
),
required(table_name, column_name, violations) AS (VALUES
    ('stg_employee_raw', 'employee_number',
     (SELECT count(*) - count(employee_number) FROM stg_employee_raw)),
    ('stg_employee_raw', 'age', (SELECT count(*) - count(age) FROM stg_employee_raw)),
    ('stg_survey_raw', 'employee_number',
     (SELECT count(*) - count(employee_number) FROM stg_survey_raw)),
    ('stg_survey_raw', 'datasurvey', (SELECT count(*) - count(datasurvey) FROM stg_survey_raw))
)
SELECT 'stg_employee_raw' AS table_name, column_name, 'max_length' AS rule_name,
       count(*) FILTER (length(content) > length_limit) AS violations, length_limit,
       max(length(content))::INT AS longest
FROM limits LEFT JOIN texts USING (column_name)
GROUP BY column_name, length_limit
UNION ALL BY NAME
SELECT *, 'not_null' AS rule_name FROM required
