-- uses: metrics, pair_scores
SELECT title AS metric, count(employee_number) AS pair_count,
       avg(score_before) AS avg_before, avg(score_after) AS avg_after,
       avg_after - avg_before AS delta, 100 * delta / nullif(avg_before, 0) AS change_pct,
       count(*) FILTER (score_after > score_before) AS improved,
       count(*) FILTER (score_after = score_before) AS unchanged,
       count(*) FILTER (score_after < score_before) AS deteriorated,
       100 * improved / nullif(pair_count, 0) AS improved_pct,
       100 * unchanged / nullif(pair_count, 0) AS unchanged_pct,
       100 * deteriorated / nullif(pair_count, 0) AS deteriorated_pct
FROM metrics LEFT JOIN pair_scores USING (metric_no)
GROUP BY title
