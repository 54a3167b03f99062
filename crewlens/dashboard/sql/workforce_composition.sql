-- uses: segmented, active
SELECT dimension, segment, count(*) AS headcount,
       100 * count(*) / (SELECT count(*) FROM active) AS share_pct, avg(age) AS avg_age
FROM segmented
WHERE attrition_flag = 0 AND dimension IN ('job_level', 'generation', 'age_band')
GROUP BY dimension, segment
