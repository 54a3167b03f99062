-- Without the surrogate key, whose order is free.
-- uses: employees
SELECT department AS department_name FROM employees GROUP BY 1 HAVING count(department) > 0
