SELECT employee_number, department, job_role, job_level,
       (SELECT department_id FROM legacy_department WHERE department_name = s.department)
           AS department_id,
       (SELECT min(job_role_id) FROM legacy_job_role AS r
        WHERE r.job_role_name = s.job_role AND r.job_level = s.job_level) AS job_role_id
FROM stg_employee_raw AS s
