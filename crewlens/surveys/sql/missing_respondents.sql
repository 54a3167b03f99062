-- uses: active
SELECT employee_number, age, gender, department_name
FROM active
ANTI JOIN (FROM stg_survey_raw WHERE datasurvey IS NOT NULL) USING (employee_number)
WHERE department_name IS NOT NULL
