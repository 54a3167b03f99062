-- Without the interval, which needs Student's t.
-- uses: metrics, pair_scores
WITH changes AS (
    SELECT employee_number, department, metric,
           avg(score_after::BIGINT - score_before)
               FILTER (score_before BETWEEN 1 AND 4 AND score_after BETWEEN 1 AND 4) AS change
    FROM pair_scores JOIN metrics USING (metric_no)
    GROUP BY ALL
)
SELECT if(department IS NULL, 'overall', 'department') AS dimension,
       coalesce(department, 'all') AS segment, metric, count(change) AS respondents,
       avg(change) AS avg_delta, stddev_samp(change) AS sd_delta
FROM changes
GROUP BY metric, ROLLUP (department)
