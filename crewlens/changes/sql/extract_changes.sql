-- uses: employees, good_employee_lines
WITH delivered AS (
    FROM (SELECT DISTINCT * FROM good_employee_lines)
    WHERE employee_number IS NOT NULL AND age IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY employee_number) = 1
),
cells AS (
    FROM (
        SELECT side, employee_number, coalesce(COLUMNS(* EXCLUDE (side, employee_number))::TEXT, '')
        FROM (SELECT 'old' AS side, * FROM employees
              UNION ALL BY NAME SELECT 'new' AS side, * FROM delivered)
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (side, employee_number))))
)
SELECT employee_number, column_name, 'changed' AS change_type,
       nullif(a.cell, '') AS old_value, nullif(b.cell, '') AS new_value
FROM cells AS a JOIN cells AS b USING (employee_number, column_name)
WHERE a.side = 'old' AND b.side = 'new' AND a.cell <> b.cell
UNION ALL
SELECT employee_number, NULL, 'added', NULL, NULL
FROM delivered ANTI JOIN employees USING (employee_number)
