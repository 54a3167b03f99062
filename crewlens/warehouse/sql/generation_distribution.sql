-- uses: profiles
SELECT generation, count(*) AS employee_count, trunc(avg(age))::INT AS avg_age,
       row_number() OVER (ORDER BY avg(age))::INT AS rank_no
FROM profiles
GROUP BY generation
