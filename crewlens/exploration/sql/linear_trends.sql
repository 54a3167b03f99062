-- uses: trend_points
SELECT x_variable, y_variable, count(px) AS n,
       CASE WHEN min(px) < max(px) THEN regr_slope(py, px) END AS slope,
       avg(py) - slope * avg(px) AS intercept,
       nullif(corr(px, py), 'NaN'::DOUBLE) ** 2 AS r_squared
FROM trend_plots LEFT JOIN trend_points USING (plot_no)
GROUP BY x_variable, y_variable
