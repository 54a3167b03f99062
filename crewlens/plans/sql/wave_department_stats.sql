-- uses: fact_satisfaction_history
SELECT department_name, survey_type, count(*) AS employee_count,
       avg(environment_satisfaction) AS avg_env_sat, avg(job_involvement) AS avg_job_inv,
       avg(job_satisfaction) AS avg_job_sat, avg(relationship_satisfaction) AS avg_rel_sat,
       avg(work_life_balance) AS avg_wlb,
       avg(environment_satisfaction_pct) AS avg_env_sat_pct,
       avg(job_satisfaction_pct) AS avg_job_sat_pct,
       count(*) FILTER (environment_satisfaction = 1) AS env_sat_low,
       count(*) FILTER (environment_satisfaction = 2) AS env_sat_medium,
       count(*) FILTER (environment_satisfaction = 3) AS env_sat_high,
       count(*) FILTER (environment_satisfaction = 4) AS env_sat_very_high
FROM fact_satisfaction_history
JOIN (SELECT employee_number, department_name FROM profiles) USING (employee_number)
WHERE department_name IS NOT NULL
GROUP BY ALL
