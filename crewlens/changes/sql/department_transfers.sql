-- uses: movement_history
SELECT a.department AS from_department, b.department AS to_department, count(*) AS transfers,
       count(*) FILTER (b.job_level > a.job_level) AS promotions
FROM movement_history AS a
JOIN movement_history AS b ON a.employee_number = b.employee_number AND a.valid_to = b.valid_from
WHERE a.department IS DISTINCT FROM b.department
GROUP BY ALL
