-- The names of the numeric variables.
SELECT column_name AS variable
FROM (DESCRIBE stg_employee_raw)
WHERE column_type <> 'VARCHAR'
  AND column_name NOT IN ('employee_count', 'standard_hours', 'job_level', 'job_satisfaction',
                          'work_life_balance', 'performance_rating')
