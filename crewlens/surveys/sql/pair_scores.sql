-- One row per pair and score.
-- uses: pairs
SELECT employee_number, department, generate_subscripts(b, 1) AS metric_no,
       unnest(b) AS score_before, unnest(a) AS score_after
FROM pairs
