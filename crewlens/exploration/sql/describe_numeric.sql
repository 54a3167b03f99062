-- uses: numeric_values
SELECT cohort, variable, round_even(10 * sum(v) / count(v), 0) / 10 AS mean,
       median(v::DOUBLE) AS median, round_even(10 * stddev_samp(v), 0) / 10 AS sd,
       min(v) AS min_value, max(v) AS max_value
FROM numeric_values
GROUP BY cohort, variable
