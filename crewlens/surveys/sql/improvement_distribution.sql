-- uses: pairs
SELECT improvement_status, count(*) AS employee_count,
       (round(10000 * count(*) / sum(count(*)) OVER ()) / 100)::DECIMAL(5, 2) AS percentage
FROM pairs
GROUP BY improvement_status
