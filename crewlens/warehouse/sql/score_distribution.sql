-- uses: score_scale
SELECT environment_satisfaction, pct AS environment_satisfaction_pct,
       coalesce(satisfaction, 'Unknown') AS environment_satisfaction_label, count(*) AS row_count
FROM legacy_satisfaction LEFT JOIN score_scale ON score = environment_satisfaction
GROUP BY ALL
