-- uses: answers, stream_history_ingest
SELECT survey_type, count(*) AS row_count, count(DISTINCT employee_number) AS employee_count,
       min(survey_date) AS first_date, max(survey_date) AS last_date,
       avg(environment_satisfaction) AS avg_env_sat, avg(job_involvement) AS avg_job_inv,
       avg(job_satisfaction) AS avg_job_sat, avg(relationship_satisfaction) AS avg_rel_sat,
       avg(work_life_balance) AS avg_wlb
FROM (
    FROM answers ANTI JOIN pulse_responses USING (survey_type) WHERE survey_type = 'BASELINE'
    UNION ALL BY NAME
    FROM stream_history_ingest
)
GROUP BY survey_type
