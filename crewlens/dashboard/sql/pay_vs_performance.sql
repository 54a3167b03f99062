-- uses: active
SELECT performance_rating, count(*) AS headcount,
       avg(percent_salary_hike) AS avg_percent_salary_hike,
       avg(monthly_income) AS avg_monthly_income,
       (SELECT nullif(corr(percent_salary_hike, performance_rating), 'NaN'::DOUBLE) FROM active)
           AS overall_r
FROM active
GROUP BY performance_rating
