-- Every staged row under 'all', and again as a leaver or a stayer.
SELECT 'all' AS cohort, * FROM stg_employee_raw
UNION ALL SELECT 'leavers', * FROM stg_employee_raw WHERE attrition = 'Yes'
UNION ALL SELECT 'stayers', * FROM stg_employee_raw WHERE attrition = 'No'
