-- uses: active
WITH asked AS (
    SELECT unnest(['overall', 'department']) AS dimension, unnest(['all', department]) AS segment,
           job_satisfaction,
           EXISTS (FROM stg_survey_raw AS s
                   WHERE s.employee_number = e.employee_number AND datasurvey IS NOT NULL)
               AS answered
    FROM active AS e
)
SELECT dimension, segment, count(*) AS headcount, count(*) FILTER (answered) AS respondents,
       100 * respondents / headcount AS response_pct,
       avg(job_satisfaction) FILTER (answered) AS respondent_job_sat,
       avg(job_satisfaction) FILTER (NOT answered) AS silent_job_sat
FROM asked
GROUP BY dimension, segment
