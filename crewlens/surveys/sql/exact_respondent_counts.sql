-- The true numbers that the respondent sketches estimate.
-- uses: employees
SELECT department AS department_name, survey_type, count(DISTINCT employee_number) AS respondents
FROM pulse_responses JOIN employees USING (employee_number)
WHERE department IS NOT NULL AND survey_type IS NOT NULL
GROUP BY CUBE (department, survey_type)
