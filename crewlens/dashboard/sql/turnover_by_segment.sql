-- uses: segmented
SELECT dimension, segment, count(*) AS total, count(*) FILTER (attrition_flag = 1) AS leavers,
       100 * avg(attrition_flag) AS turnover_pct
FROM segmented
WHERE dimension IN ('department', 'generation', 'tenure_category')
GROUP BY dimension, segment
