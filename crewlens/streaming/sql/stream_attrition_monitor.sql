-- uses: employee_upsert
SELECT department, count(*) FILTER (NOT has_left) AS headcount,
       count(*) FILTER (has_left) AS leavers, 100 * leavers / count(*) AS turnover_pct
FROM (
    SELECT department, coalesce(lower(rtrim(attrition, ' ')) = 'yes', false) AS has_left
    FROM employee_upsert
)
GROUP BY department
