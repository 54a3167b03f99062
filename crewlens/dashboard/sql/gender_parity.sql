-- uses: segmented
SELECT dimension, segment, count(*) AS headcount,
       count(*) FILTER (gender = 'Female') AS female_count,
       count(*) FILTER (gender = 'Male') AS male_count,
       count(*) FILTER (gender IS NULL OR gender NOT IN ('Female', 'Male')) AS other_count,
       100 * female_count / headcount AS female_pct, female_pct - 50 AS gap_points
FROM segmented
WHERE attrition_flag = 0 AND dimension IN ('overall', 'job_level', 'department')
GROUP BY dimension, segment
