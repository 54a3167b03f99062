-- uses: describe_numeric
SELECT variable, max(mean) FILTER (cohort = 'all') AS overall_mean,
       max(mean) FILTER (cohort = 'leavers') AS leaver_mean,
       max(mean) FILTER (cohort = 'stayers') AS stayer_mean
FROM (VALUES ('age'), ('monthly_income'), ('years_at_company')) AS shown(variable)
LEFT JOIN describe_numeric USING (variable)
GROUP BY variable
