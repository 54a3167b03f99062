-- uses: profiles
SELECT employee_number, age, age_band, gender, marital_status, generation, attrition,
       attrition_flag, retirement_risk, years_to_retirement, retire_in_5yrs_flag_bit,
       retire_in_5yrs_flag_varchar, total_working_years, num_companies_worked, education_level,
       education_level_label, education_field, department_name, job_role_name, job_level,
       job_level_label, is_manager, business_travel, over_time, years_at_company, tenure_category,
       years_in_current_role, years_with_curr_manager, years_since_last_promotion,
       distance_from_home_band, monthly_income, annual_income, compensation_level_label,
       percent_salary_hike, stock_option_level, performance_rating, performance_rating_label,
       performance_percent, job_involvement, job_involvement_label, training_times_last_year,
       job_satisfaction, job_satisfaction_pct, environment_satisfaction,
       environment_satisfaction_label, relationship_satisfaction, relationship_satisfaction_label,
       work_life_balance, work_life_balance_label
FROM profiles
