-- uses: employees
SELECT attrition, count(*) AS employee_count,
       (round(10000 * count(*) / sum(count(*)) OVER ()) / 100)::DECIMAL(5, 2) AS percentage
FROM employees
GROUP BY attrition
