-- uses: wave_department_stats
SELECT department_name, survey_type, employee_count,
       try_cast(COLUMNS('^avg_.*(sat|inv|wlb)$')::DECIMAL(38, 12) AS DECIMAL(5, 2))
FROM wave_department_stats
ORDER BY ALL
