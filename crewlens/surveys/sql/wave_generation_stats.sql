-- uses: fact_satisfaction_history
SELECT generation, survey_type, count(*) AS employee_count,
       avg(environment_satisfaction) AS avg_env_sat, avg(job_involvement) AS avg_job_inv,
       avg(job_satisfaction) AS avg_job_sat, avg(relationship_satisfaction) AS avg_rel_sat,
       avg(work_life_balance) AS avg_wlb,
       avg(environment_satisfaction_pct) AS avg_env_sat_pct,
       avg(job_satisfaction_pct) AS avg_job_sat_pct
FROM fact_satisfaction_history
JOIN (SELECT employee_number, generation FROM profiles) USING (employee_number)
GROUP BY ALL
