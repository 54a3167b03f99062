-- The staged rows that become employees.
SELECT *
FROM (SELECT DISTINCT * FROM stg_employee_raw WHERE employee_number IS NOT NULL AND age IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY employee_number) = 1
