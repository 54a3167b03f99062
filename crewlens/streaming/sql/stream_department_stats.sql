-- uses: employees, response_totals
SELECT department AS department_name, survey_type, count(*) AS response_count,
       avg(environment_satisfaction) AS avg_env_sat, avg(job_involvement) AS avg_job_inv,
       avg(job_satisfaction) AS avg_job_sat, avg(relationship_satisfaction) AS avg_rel_sat,
       avg(work_life_balance) AS avg_wlb
FROM response_totals
JOIN (SELECT employee_number, department FROM employees) USING (employee_number)
WHERE survey_type IS NOT NULL AND department IS NOT NULL
GROUP BY ALL
