-- uses: complete_values, numeric_variables
SELECT *, row_number() OVER (ORDER BY round(r, 9) DESC NULLS LAST, variable)::INT AS rank_no
FROM (
    SELECT variable, nullif(corr(v, income) FILTER (cohort = 'all'), 'NaN'::DOUBLE) AS r
    FROM numeric_variables LEFT JOIN complete_values USING (variable)
    GROUP BY variable
)
