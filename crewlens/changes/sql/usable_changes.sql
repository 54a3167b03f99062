-- Each change once, if it has a number and is an erasure or has an age.
SELECT DISTINCT *
FROM employee_updates
WHERE employee_number IS NOT NULL AND (is_deleted OR age IS NOT NULL)
