-- Each dated answer with its active, placed employee. The lists b, a and d hold the five scores
-- before, after, and their differences.
-- uses: active
SELECT e.*,
       [e.environment_satisfaction, e.job_involvement, e.job_satisfaction,
        e.relationship_satisfaction, e.work_life_balance] AS b,
       [s.environment_satisfaction, s.job_involvement, s.job_satisfaction,
        s.relationship_satisfaction, s.work_life_balance] AS a,
       [a[1]::BIGINT - b[1], a[2]::BIGINT - b[2], a[3]::BIGINT - b[3], a[4]::BIGINT - b[4],
        a[5]::BIGINT - b[5]] AS d,
       d[1] + d[2] + d[3] + d[4] + d[5] AS total,
       CASE sign(total) WHEN 1 THEN 'Improved' WHEN -1 THEN 'Deteriorated' ELSE 'No Change'
       END AS improvement_status
FROM active AS e JOIN stg_survey_raw AS s USING (employee_number)
WHERE is_placed AND datasurvey IS NOT NULL
