SELECT *, round_even(1000 * n / sum(n) OVER (), 0) / 10 AS pct,
       row_number() OVER (ORDER BY n DESC, over_time NULLS LAST)::INT AS rank_no
FROM (SELECT over_time, count(*) AS n FROM stg_employee_raw WHERE attrition = 'Yes' GROUP BY ALL)
