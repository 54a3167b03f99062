-- uses: active
SELECT job_role_name, count(*) FILTER (gender = 'Female') AS female_count,
       count(*) FILTER (gender = 'Male') AS male_count,
       avg(monthly_income) FILTER (gender = 'Female') AS avg_female_income,
       avg(monthly_income) FILTER (gender = 'Male') AS avg_male_income,
       100 * (avg_male_income - avg_female_income) / nullif(avg_male_income, 0) AS gap_pct
FROM active
WHERE monthly_income IS NOT NULL AND gender IN ('Female', 'Male')
GROUP BY job_role_name
