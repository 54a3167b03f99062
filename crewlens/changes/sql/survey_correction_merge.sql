-- uses: good_survey_lines
WITH corrections AS (
    SELECT DISTINCT *
    FROM good_survey_lines
    WHERE employee_number IS NOT NULL AND datasurvey IS NOT NULL
)
SELECT *, 'stored' AS origin FROM stg_survey_raw ANTI JOIN corrections USING (employee_number)
UNION ALL
SELECT *, 'correction' FROM corrections
