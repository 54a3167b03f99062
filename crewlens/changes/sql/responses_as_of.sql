-- uses: employee_states
SELECT response_id, r.employee_number, survey_type, submitted_at, environment_satisfaction,
       job_involvement, job_satisfaction, relationship_satisfaction, work_life_balance,
       coalesce(status, 'unknown') AS status, department, job_role, job_level
FROM pulse_responses AS r
LEFT JOIN employee_states AS s
    ON s.employee_number = r.employee_number AND changed_at <= submitted_at
QUALIFY row_number() OVER (
    PARTITION BY response_id ORDER BY changed_at DESC, change_id DESC NULLS LAST) = 1
