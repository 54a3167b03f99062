-- uses: active
SELECT distance_from_home_band, count(*) AS headcount,
       avg(environment_satisfaction) AS avg_env_sat, avg(job_involvement) AS avg_job_inv,
       avg(job_satisfaction) AS avg_job_sat, avg(relationship_satisfaction) AS avg_rel_sat,
       avg(work_life_balance) AS avg_wlb, avg(performance_rating) AS avg_performance_rating
FROM active
GROUP BY distance_from_home_band
