-- uses: segmented
SELECT dimension, segment, count(*) AS headcount,
       count(*) FILTER (age BETWEEN 55 AND 60) AS retiring_soon,
       100 * retiring_soon / headcount AS retiring_soon_pct,
       count(*) FILTER (age >= 60) AS at_retirement_age
FROM segmented
WHERE attrition_flag = 0 AND dimension IN ('overall', 'department', 'job_role')
GROUP BY dimension, segment
