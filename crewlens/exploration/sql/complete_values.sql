-- The values of the rows that have every numeric variable.
-- uses: numeric_values
SELECT * FROM numeric_values QUALIFY count(v) OVER (PARTITION BY row_no) = 20
