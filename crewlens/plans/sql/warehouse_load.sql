-- uses: file_employees
UNPIVOT (
    SELECT count(*) AS d_employee, count(*) AS d_education, count(*) AS f_employee_movement,
           count(*) AS f_satisfaction, count(DISTINCT department) AS d_department,
           count(DISTINCT (job_role, job_level)) FILTER (job_role IS NOT NULL) AS d_job_role,
           (SELECT count(*) FROM good_employee_lines) - count(*) AS quarantine
    FROM file_employees
) ON COLUMNS(*) INTO NAME table_name VALUE row_count
