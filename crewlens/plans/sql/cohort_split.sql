SELECT employee_number,
       CASE attrition WHEN 'Yes' THEN 'leavers' WHEN 'No' THEN 'stayers' END AS cohort,
       (attrition = 'Yes')::INT AS attrition_target, attrition, gender, department, marital_status,
       job_role, job_level::TEXT AS job_level, job_satisfaction::TEXT AS job_satisfaction,
       work_life_balance::TEXT AS work_life_balance, performance_rating::TEXT AS performance_rating
FROM stg_employee_raw
