SELECT department, job_level, count(*) AS total, count(attrition) AS known_count,
       count(*) FILTER (attrition = 'Yes') AS leavers,
       round_even(1000 * leavers / nullif(known_count, 0), 0) / 10 AS rate
FROM stg_employee_raw
GROUP BY department, job_level
