WITH points(variable, dimension, segment, v) AS (
    SELECT 'monthly_income', 'attrition', attrition, monthly_income::BIGINT FROM stg_employee_raw
    UNION ALL SELECT 'age', 'attrition', attrition, age FROM stg_employee_raw
    UNION ALL SELECT 'monthly_income', 'job_level', job_level, monthly_income FROM stg_employee_raw
    WHERE attrition = 'No'
),
fenced AS (
    SELECT *, quantile_cont(v, 0.25) OVER plot AS q1, quantile_cont(v, 0.75) OVER plot AS q3,
           v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM points
    WHERE v IS NOT NULL
    WINDOW plot AS (PARTITION BY variable, dimension, segment)
)
SELECT variable, dimension, segment, count(*) AS n, min(v) FILTER (inside) AS lower_whisker, q1,
       median(v) AS median, q3, max(v) FILTER (inside) AS upper_whisker, avg(v) AS mean,
       count(*) FILTER (NOT inside) AS outlier_count
FROM fenced
GROUP BY ALL
