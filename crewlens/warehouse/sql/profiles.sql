-- Each employee with every derived warehouse column.
-- uses: employees, score_scale
SELECT e.* EXCLUDE (job_role, job_level),
       department AS department_name,
       education AS education_level,
       e.job_role IS NOT NULL AND e.job_level IS NOT NULL AS has_role,
       has_role AND department IS NOT NULL AS is_placed,
       CASE WHEN has_role THEN e.job_role END AS job_role_name,
       CASE WHEN has_role THEN e.job_level END AS job_level,
       CASE WHEN has_role THEN CASE e.job_level
           WHEN 1 THEN 'Associate' WHEN 2 THEN 'Specialist' WHEN 3 THEN 'Expert'
           WHEN 4 THEN 'Lead' WHEN 5 THEN 'Principal' ELSE 'Unknown' END
       END AS job_level_label,
       CASE WHEN has_role THEN (e.job_role ILIKE '%manager%' OR e.job_role ILIKE '%director%')::INT
       END AS is_manager,
       coalesce(lower(rtrim(attrition, ' ')) = 'yes', false)::INT AS attrition_flag,
       CASE WHEN age < 18 THEN 'Unknown' WHEN age < 20 THEN '18-19' WHEN age > 59 THEN '60+'
           ELSE format('{0}0-{0}9', age // 10)
       END AS age_band,
       2026 - age::BIGINT AS born,
       try_cast(born AS INT) AS birth_year,
       CASE WHEN born < 1946 THEN 'Unknown' WHEN born <= 1964 THEN 'Baby Boomers'
           WHEN born <= 1980 THEN 'Generation X' WHEN born <= 1996 THEN 'Millennials'
           WHEN born <= 2010 THEN 'Generation Z' WHEN born <= 2024 THEN 'Generation Alpha'
           ELSE 'Generation Beta'
       END AS generation,
       (age >= 60)::INT AS retirement_risk,
       try_cast(60 - age::BIGINT AS INT) AS years_to_retirement,
       (age BETWEEN 55 AND 60)::INT AS retire_in_5yrs_flag_bit,
       if(age BETWEEN 55 AND 60, 'Within 5 years', 'No') AS retire_in_5yrs_flag_varchar,
       CASE education WHEN 1 THEN 'Below College' WHEN 2 THEN 'College' WHEN 3 THEN 'Bachelor'
           WHEN 4 THEN 'Master' WHEN 5 THEN 'Doctor' ELSE 'Unknown'
       END AS education_level_label,
       CASE WHEN distance_from_home > 15 THEN 'Far (>15)'
           WHEN distance_from_home > 5 THEN 'Medium (6-15)'
           WHEN distance_from_home >= 0 THEN 'Near (0-5)' ELSE 'Unknown'
       END AS distance_from_home_band,
       CASE WHEN years_at_company > 10 THEN 'Senior (11+)'
           WHEN years_at_company > 5 THEN 'Mid (6-10)'
           WHEN years_at_company > 1 THEN 'Early (2-5)'
           WHEN years_at_company >= 0 THEN 'New Hire (0-1)' ELSE 'Unknown'
       END AS tenure_category,
       CASE WHEN monthly_income IS NULL THEN 'Unknown' WHEN monthly_income < 3000 THEN 'Low'
           WHEN monthly_income <= 8000 THEN 'Medium' ELSE 'High'
       END AS compensation_level_label,
       12 * monthly_income::BIGINT AS annual_income,
       rating.pct AS performance_percent,
       CASE performance_rating WHEN 1 THEN 'Low' WHEN 2 THEN 'Good' WHEN 3 THEN 'Excellent'
           WHEN 4 THEN 'Outstanding' ELSE 'Unknown'
       END AS performance_rating_label,
       CASE WHEN attrition_flag = 0 AND years_since_last_promotion BETWEEN 2026 - 9999 AND 2025
           THEN make_date(2026 - years_since_last_promotion, 1, 22)
       END AS date_movement,
       job.pct AS job_satisfaction_pct,
       env.pct AS environment_satisfaction_pct,
       coalesce(env.satisfaction, 'Unknown') AS environment_satisfaction_label,
       coalesce(inv.satisfaction, 'Unknown') AS job_involvement_label,
       coalesce(rel.satisfaction, 'Unknown') AS relationship_satisfaction_label,
       coalesce(wlb.balance, 'Unknown') AS work_life_balance_label
FROM employees AS e
LEFT JOIN score_scale AS rating ON rating.score = performance_rating
LEFT JOIN score_scale AS env ON env.score = environment_satisfaction
LEFT JOIN score_scale AS inv ON inv.score = job_involvement
LEFT JOIN score_scale AS job ON job.score = job_satisfaction
LEFT JOIN score_scale AS rel ON rel.score = relationship_satisfaction
LEFT JOIN score_scale AS wlb ON wlb.score = work_life_balance
