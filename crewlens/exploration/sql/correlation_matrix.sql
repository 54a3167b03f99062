-- uses: complete_values
SELECT cohort, a.variable AS var1, b.variable AS var2, count(*) AS n,
       nullif(corr(a.v, b.v), 'NaN'::DOUBLE) AS r, var1 <= var2 AS in_upper_triangle
FROM complete_values AS a JOIN complete_values AS b USING (cohort, row_no)
GROUP BY cohort, a.variable, b.variable
