-- uses: employees
SELECT *,
       CASE WHEN employee_number IS NULL THEN 'missing_number' WHEN age IS NULL THEN 'missing_age'
           WHEN employee_number IN (SELECT employee_number FROM employees) THEN 'repeated_row'
           ELSE 'conflicting_key'
       END AS reason
FROM (FROM stg_employee_raw EXCEPT ALL FROM employees)
