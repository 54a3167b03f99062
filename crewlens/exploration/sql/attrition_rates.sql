-- uses: attrition_segments
SELECT *, rank() OVER (PARTITION BY dimension ORDER BY rate DESC)::INT AS rank_no
FROM (
    SELECT dimension, segment, count(*) AS total, count(*) FILTER (attrition = 'Yes') AS leavers,
           round_even(1000 * leavers / total, 0) / 10 AS rate
    FROM attrition_segments
    GROUP BY dimension, segment
)
