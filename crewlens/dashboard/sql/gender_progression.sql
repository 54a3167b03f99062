-- uses: active
SELECT gender, count(*) AS headcount, avg(job_level) AS avg_job_level,
       avg(years_since_last_promotion) AS avg_years_since_last_promotion,
       avg(years_in_current_role) AS avg_years_in_current_role,
       100 * avg(coalesce(is_manager, 0)) AS manager_pct
FROM active
GROUP BY gender
