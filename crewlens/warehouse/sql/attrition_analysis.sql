-- uses: profiles
SELECT employee_number, age, age_band, gender, generation, attrition, attrition_flag,
       department_name, job_role_name, is_manager, years_at_company, tenure_category,
       monthly_income, compensation_level_label, over_time, distance_from_home_band,
       job_satisfaction, work_life_balance, work_life_balance_label, performance_rating,
       performance_rating_label
FROM profiles
WHERE is_placed
