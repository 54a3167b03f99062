-- uses: employees, usable_changes
WITH states AS (
    SELECT employee_number, changed_at, is_deleted, department, job_role, job_level,
           CASE WHEN NOT is_deleted THEN [department, job_role, job_level::TEXT] END AS place
    FROM (
        FROM usable_changes
        UNION ALL BY NAME
        SELECT *, TIMESTAMP '2026-01-22' AS changed_at, false AS is_deleted FROM employees
    )
    QUALIFY row_number() OVER (
        PARTITION BY employee_number, changed_at ORDER BY change_id DESC NULLS LAST) = 1
),
moves AS (
    FROM states
    QUALIFY place IS DISTINCT FROM
        lag(place) OVER (PARTITION BY employee_number ORDER BY changed_at)
),
ended AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY employee_number ORDER BY changed_at) AS valid_to
    FROM moves
)
SELECT employee_number,
       row_number() OVER (PARTITION BY employee_number ORDER BY changed_at)::INT AS spell_no,
       department, job_role, job_level, changed_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM ended
WHERE NOT is_deleted
