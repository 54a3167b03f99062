-- uses: score_scale
SELECT legacy_satisfaction.*, pct AS environment_satisfaction_pct
FROM legacy_satisfaction LEFT JOIN score_scale ON score = environment_satisfaction
