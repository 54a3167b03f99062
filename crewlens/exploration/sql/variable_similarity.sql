-- uses: correlation_matrix
WITH kept AS (FROM correlation_matrix WHERE cohort = 'all' AND r IS NOT NULL)
SELECT *, row_number() OVER (PARTITION BY var1 ORDER BY round(distance, 9), var2)::INT AS rank_no
FROM (
    SELECT a.var1, b.var1 AS var2, sqrt(sum((a.r - b.r) ** 2)) AS distance
    FROM kept AS a JOIN kept AS b ON a.var2 = b.var2 AND a.var1 <> b.var1
    GROUP BY a.var1, b.var1
)
