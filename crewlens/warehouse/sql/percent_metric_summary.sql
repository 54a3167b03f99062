-- uses: score_scale
SELECT 'job_satisfaction_pct' AS metric, avg(pct) AS avg_pct, min(pct) AS min_pct,
       max(pct) AS max_pct
FROM legacy_satisfaction JOIN score_scale ON score = job_satisfaction
UNION ALL
SELECT 'environment_satisfaction_pct', avg(pct), min(pct), max(pct)
FROM legacy_satisfaction JOIN score_scale ON score = environment_satisfaction
