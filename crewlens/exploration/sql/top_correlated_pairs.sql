-- uses: complete_values
WITH used AS (
    SELECT cohort, row_no, variable, v
    FROM complete_values WHERE cohort <> 'leavers' AND target IS NOT NULL
    UNION
    SELECT cohort, row_no, 'attrition', target
    FROM complete_values WHERE cohort = 'all' AND target IS NOT NULL
),
coefficients AS (
    SELECT cohort, a.variable AS var1, b.variable AS var2, corr(a.v, b.v) AS r
    FROM used AS a JOIN used AS b USING (cohort, row_no)
    WHERE a.variable < b.variable
    GROUP BY ALL
)
SELECT cohort,
       row_number() OVER (PARTITION BY cohort ORDER BY round(abs(r), 9) DESC, var1, var2)::INT
           AS rank_no,
       var1, var2, r
FROM coefficients
WHERE isfinite(r)
QUALIFY rank_no <= 10
