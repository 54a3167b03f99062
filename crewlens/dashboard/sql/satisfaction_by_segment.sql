-- uses: segmented
SELECT dimension, segment, count(*) AS headcount,
       avg(environment_satisfaction) AS avg_env_sat, avg(job_involvement) AS avg_job_inv,
       avg(job_satisfaction) AS avg_job_sat, avg(relationship_satisfaction) AS avg_rel_sat,
       avg(work_life_balance) AS avg_wlb
FROM segmented
WHERE attrition_flag = 0
  AND dimension IN ('department', 'gender', 'generation', 'job_role', 'tenure_category')
GROUP BY dimension, segment
