-- uses: response_totals
SELECT employee_number, response_id, survey_type, submitted_at, environment_satisfaction,
       job_involvement, job_satisfaction, relationship_satisfaction, work_life_balance,
       first_value(submitted_at) OVER own AS first_submitted_at,
       try_cast(total - first_value(total) OVER own AS INT) AS total_delta
FROM response_totals
WHERE employee_number IS NOT NULL AND submitted_at IS NOT NULL
WINDOW own AS (PARTITION BY employee_number ORDER BY submitted_at, response_id)
QUALIFY lead(response_id) OVER own IS NULL
