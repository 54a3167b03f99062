-- uses: profiles
SELECT employee_number, age_band, gender, generation, department_name, job_role_name,
       job_level_label, education_level_label, years_at_company, monthly_income, annual_income,
       compensation_level_label, percent_salary_hike, stock_option_level, performance_rating,
       performance_rating_label
FROM profiles
WHERE is_placed
