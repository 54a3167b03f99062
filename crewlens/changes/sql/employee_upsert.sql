-- uses: employees, usable_changes
WITH newest AS (
    FROM usable_changes
    QUALIFY row_number() OVER (
        PARTITION BY employee_number ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_change_id FROM employees ANTI JOIN newest USING (employee_number)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, is_deleted), change_id FROM newest WHERE NOT is_deleted
