WITH spellings AS (
    SELECT column_name, spelling, count(*) AS row_count, lower(trim(spelling, ' ')) AS plain
    FROM stg_employee_raw
    UNPIVOT (spelling FOR column_name IN (
        attrition, business_travel, department, education_field, gender, job_role, marital_status,
        over18, over_time))
    GROUP BY ALL
),
usual AS (
    SELECT column_name, plain, first(spelling ORDER BY row_count DESC, spelling) AS usual_spelling
    FROM spellings
    GROUP BY ALL
)
SELECT column_name, spelling, row_count, usual_spelling
FROM spellings JOIN usual USING (column_name, plain)
WHERE spelling <> usual_spelling
