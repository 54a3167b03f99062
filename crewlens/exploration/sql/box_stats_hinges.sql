WITH points(variable, dimension, segment, v) AS (
    SELECT 'monthly_income', 'overall', 'all', monthly_income FROM stg_employee_raw
    UNION ALL SELECT 'monthly_income', 'job_level', job_level, monthly_income FROM stg_employee_raw
    UNION ALL SELECT 'monthly_income', 'attrition', attrition, monthly_income FROM stg_employee_raw
    UNION ALL SELECT 'age', 'attrition', attrition, age FROM stg_employee_raw
    UNION ALL
    SELECT 'years_at_company', 'attrition', attrition, years_at_company FROM stg_employee_raw
),
sorted AS (
    SELECT variable, dimension, segment, list(v::BIGINT ORDER BY v) AS s, count(*) AS n,
           median(v) AS median, avg(v) AS mean, ((n + 3) // 2) / 2 AS d
    FROM points
    WHERE v IS NOT NULL AND segment IS NOT NULL
    GROUP BY variable, dimension, segment
),
boxes AS (
    SELECT *, (s[floor(d)::INT] + s[ceil(d)::INT]) / 2 AS lo,
           (s[-floor(d)::INT] + s[-ceil(d)::INT]) / 2 AS hi
    FROM sorted
),
fenced AS (
    SELECT *, [x FOR x IN s IF x BETWEEN lo - 1.5 * (hi - lo) AND hi + 1.5 * (hi - lo)] AS inside
    FROM boxes
)
SELECT variable, dimension, segment, n, inside[1] AS lower_whisker, lo AS lower_hinge, median,
       hi AS upper_hinge, inside[-1] AS upper_whisker, mean, n - len(inside) AS outlier_count
FROM fenced
