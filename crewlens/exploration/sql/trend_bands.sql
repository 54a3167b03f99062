-- Without the bounds, which need Student's t.
-- uses: linear_trends
WITH ranges AS (
    SELECT x_variable, min(px) AS low, max(px) AS high, unnest(range(1, 81))::INT AS point_no
    FROM trend_plots JOIN trend_points USING (plot_no)
    GROUP BY x_variable
)
SELECT x_variable, y_variable, point_no, low + (high - low) * (point_no - 1) / 79 AS x,
       intercept + slope * x AS fit
FROM ranges JOIN linear_trends USING (x_variable)
WHERE low < high
