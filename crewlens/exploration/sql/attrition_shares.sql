-- uses: attrition_segments
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY dimension, segment) AS segment_size,
           count(*) OVER (PARTITION BY dimension, attrition) AS cohort_size,
           count(*) FILTER (attrition = 'Yes') OVER (PARTITION BY dimension, segment) AS leavers
    FROM attrition_segments
)
SELECT dimension, segment, attrition, count(*) AS n, n / segment_size AS segment_share,
       round_even(1000 * n / cohort_size, 0) / 10 AS cohort_pct,
       dense_rank() OVER (PARTITION BY dimension ORDER BY leavers / segment_size)::INT
           AS segment_rank
FROM sized
GROUP BY dimension, segment, attrition, segment_size, cohort_size, leavers
