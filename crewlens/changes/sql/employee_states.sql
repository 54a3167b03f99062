-- Every state of the extract and the feed, before those of one instant are reduced to the last.
-- uses: employees, usable_changes
SELECT employee_number, changed_at, change_id,
       CASE WHEN is_deleted THEN 'erased' WHEN lower(rtrim(attrition, ' ')) = 'yes' THEN 'left'
           ELSE 'active' END AS status,
       if(is_deleted, NULL, department) AS department,
       if(is_deleted, NULL, job_role) AS job_role,
       if(is_deleted, NULL, job_level) AS job_level
FROM (
    FROM usable_changes
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2026-01-22' AS changed_at, false AS is_deleted FROM employees
)
