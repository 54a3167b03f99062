-- uses: pairs
WITH gone AS (FROM profiles WHERE attrition_flag = 1)
SELECT count(*) AS headcount,
       (SELECT count(*) FROM gone) AS leavers,
       (SELECT 100 * avg(attrition_flag) FROM profiles) AS attrition_pct,
       100 * avg(if(gender = 'Female', 1, 0)) AS female_pct,
       avg(age) AS avg_age,
       avg(monthly_income) AS avg_monthly_income,
       count(*) FILTER (age BETWEEN 55 AND 60) AS retiring_soon,
       (SELECT 100 * avg(if(years_at_company BETWEEN 0 AND 5, 1, 0)) FROM gone) AS early_exit_pct,
       (SELECT 100 * avg(if(total < 0, 1, 0)) FROM pairs) AS deteriorated_pct
FROM active
