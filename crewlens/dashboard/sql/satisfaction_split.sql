-- uses: active_scores, metrics
SELECT metric, count(*) FILTER (score IN (3, 4)) AS satisfied,
       count(*) FILTER (score IN (1, 2)) AS dissatisfied,
       count(employee_number) - satisfied - dissatisfied AS unrated,
       100 * satisfied / nullif(satisfied + dissatisfied, 0) AS satisfied_pct
FROM metrics LEFT JOIN active_scores USING (metric)
GROUP BY metric
