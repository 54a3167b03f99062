-- uses: employees, employee_upsert
WITH stored AS (
    SELECT employee_number, count(datasurvey) AS n
    FROM employees LEFT JOIN stg_survey_raw USING (employee_number)
    GROUP BY employee_number
),
later AS (
    SELECT *, coalesce(lower(rtrim(attrition, ' ')) = 'yes', false)::INT AS attrition_flag,
           department IS NOT NULL AND job_role IS NOT NULL AND job_level IS NOT NULL AS is_placed
    FROM employee_upsert
)
SELECT employee_number,
       CASE WHEN n IS NULL THEN 'added' WHEN age IS NULL THEN 'removed' ELSE 'kept' END AS status,
       attrition_flag, department AS department_name, monthly_income,
       if(attrition_flag = 0, job_satisfaction, NULL) AS baseline_job_sat,
       if(attrition_flag = 0, 1, 0)::BIGINT AS baseline_rows,
       if(status = 'kept', n, 0) AS follow_up_rows,
       if(status = 'removed', n, 0) AS orphan_rows,
       if(attrition_flag = 0 AND is_placed, follow_up_rows, 0) AS comparison_rows
FROM stored FULL JOIN later USING (employee_number)
