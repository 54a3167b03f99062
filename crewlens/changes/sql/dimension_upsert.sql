-- Without the ids of new members, whose order is free.
-- uses: employees
WITH deployed(dimension, member_name, job_level, legacy_id) AS (
    SELECT 'department', department_name, NULL::INT, department_id FROM legacy_department
    UNION ALL SELECT 'job_role', job_role_name, job_level, job_role_id FROM legacy_job_role
),
seen AS (
    SELECT 'department', department, NULL::INT FROM employees WHERE department IS NOT NULL
    UNION SELECT 'job_role', job_role, job_level FROM employees WHERE job_role IS NOT NULL
)
FROM deployed
UNION ALL
SELECT *, NULL FROM (FROM seen EXCEPT SELECT * EXCLUDE (legacy_id) FROM deployed)
