-- uses: numeric_values
SELECT cohort, variable, count(v) AS n, count(*) - count(v) AS null_count, min(v) AS min_value,
       quantile_cont(v::DOUBLE, 0.25) AS q1, median(v::DOUBLE) AS median, avg(v) AS mean,
       quantile_cont(v::DOUBLE, 0.75) AS q3, max(v) AS max_value
FROM numeric_values
GROUP BY ALL
