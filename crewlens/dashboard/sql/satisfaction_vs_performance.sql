-- uses: active_scores
SELECT metric, performance_rating, count(*) AS headcount, avg(score) AS avg_score,
       nullif(any_value(r), 'NaN'::DOUBLE) AS overall_r
FROM (
    SELECT *, corr(score, performance_rating) OVER (PARTITION BY metric) AS r
    FROM active_scores
    WHERE score IS NOT NULL AND performance_rating IS NOT NULL
)
GROUP BY metric, performance_rating
