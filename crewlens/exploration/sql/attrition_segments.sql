-- Each staged row's attrition under each of the five dimensions.
SELECT unnest(['department', 'job_role', 'marital_status', 'job_satisfaction', 'over_time'])
           AS dimension,
       unnest([department, job_role, marital_status, job_satisfaction::TEXT, over_time]) AS segment,
       attrition
FROM stg_employee_raw
