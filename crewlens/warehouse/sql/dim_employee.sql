-- uses: profiles
SELECT employee_number, age, gender, marital_status, over18, distance_from_home, employee_count,
       total_working_years, num_companies_worked, standard_hours, attrition, age_band, birth_year,
       generation, retirement_risk, years_to_retirement, retire_in_5yrs_flag_bit,
       retire_in_5yrs_flag_varchar, attrition_flag
FROM profiles
