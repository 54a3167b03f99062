-- Without the surrogate key, whose order is free.
-- uses: profiles
SELECT employee_number, education_level, education_field, education_level_label FROM profiles
