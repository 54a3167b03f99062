-- Without the surrogate keys, whose order is free.
-- uses: profiles
SELECT employee_number, job_role_name, job_level, department_name, business_travel, over_time,
       years_at_company, years_in_current_role, years_with_curr_manager,
       years_since_last_promotion, job_involvement, monthly_income, monthly_rate, hourly_rate,
       daily_rate, percent_salary_hike, stock_option_level, performance_rating,
       training_times_last_year, distance_from_home_band, job_involvement_label, tenure_category,
       compensation_level_label, annual_income, performance_percent, performance_rating_label,
       date_movement, NULL::INT AS date_movement_flag
FROM profiles
