-- Without the surrogate key, whose order is free.
-- uses: employees
SELECT DISTINCT job_role AS job_role_name, job_level,
       if(job_level BETWEEN 1 AND 5,
          ['Associate', 'Specialist', 'Expert', 'Lead', 'Principal'][job_level],
          'Unknown') AS job_level_label,
       regexp_matches(lower(job_role), 'manager|director')::INT AS is_manager
FROM employees
WHERE job_role IS NOT NULL
