-- uses: box_stats_hinges
WITH fences AS (
    SELECT dimension, segment, lower_hinge - 1.5 * (upper_hinge - lower_hinge) AS lower_fence,
           upper_hinge + 1.5 * (upper_hinge - lower_hinge) AS upper_fence
    FROM box_stats_hinges
    WHERE dimension <> 'attrition'
)
SELECT dimension, employee_number, job_level, monthly_income,
       if(monthly_income < lower_fence, 'low', 'high') AS side, lower_fence, upper_fence
FROM (SELECT *, unnest(['all', job_level::TEXT]) AS segment FROM stg_employee_raw)
JOIN fences USING (segment)
WHERE monthly_income NOT BETWEEN lower_fence AND upper_fence
