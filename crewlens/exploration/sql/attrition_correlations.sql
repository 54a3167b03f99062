-- uses: complete_values, numeric_variables
SELECT *, round_even(100 * r, 0) / 100 AS r_rounded, r > 0 AS is_positive,
       row_number() OVER (ORDER BY round(r, 9) NULLS LAST, variable)::INT AS rank_no
FROM (
    SELECT variable, nullif(corr(v, target) FILTER (cohort = 'all'), 'NaN'::DOUBLE) AS r
    FROM numeric_variables LEFT JOIN complete_values USING (variable)
    GROUP BY variable
)
