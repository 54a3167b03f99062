-- The employees in the CSV delivery.
-- uses: good_employee_lines
SELECT *
FROM (SELECT DISTINCT * FROM good_employee_lines)
WHERE employee_number IS NOT NULL AND age IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY employee_number) = 1
