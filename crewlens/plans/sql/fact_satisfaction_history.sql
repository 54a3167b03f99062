-- Without the surrogate key, whose order is free.
-- uses: answers, score_scale
SELECT answers.*,
       coalesce(env.satisfaction, 'Unknown') AS environment_satisfaction_label,
       coalesce(inv.satisfaction, 'Unknown') AS job_involvement_label,
       coalesce(job.satisfaction, 'Unknown') AS job_satisfaction_label,
       coalesce(rel.satisfaction, 'Unknown') AS relationship_satisfaction_label,
       coalesce(wlb.balance, 'Unknown') AS work_life_balance_label,
       env.pct AS environment_satisfaction_pct, job.pct AS job_satisfaction_pct
FROM answers
LEFT JOIN score_scale AS env ON env.score = environment_satisfaction
LEFT JOIN score_scale AS inv ON inv.score = job_involvement
LEFT JOIN score_scale AS job ON job.score = job_satisfaction
LEFT JOIN score_scale AS rel ON rel.score = relationship_satisfaction
LEFT JOIN score_scale AS wlb ON wlb.score = work_life_balance
