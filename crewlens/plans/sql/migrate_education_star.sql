-- Without the education id, whose order is free.
-- uses: profiles
SELECT employee_number, monthly_income, education_level, education_field, education_level_label
FROM profiles
