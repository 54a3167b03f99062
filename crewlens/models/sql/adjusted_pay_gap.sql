-- The coefficient is found by removing each job's mean from gender and from log income.
-- uses: active
WITH centred AS (
    SELECT department, (gender = 'Female')::INT AS female, ln(monthly_income) AS y,
           female - avg(female) OVER job AS female_within, y - avg(y) OVER job AS y_within
    FROM active
    WHERE gender IN ('Female', 'Male') AND monthly_income > 0 AND has_role
    WINDOW job AS (PARTITION BY department, job_role_name, job_level)
)
SELECT department, sum(female)::BIGINT AS female_count, sum(1 - female)::BIGINT AS male_count,
       exp(avg(y) FILTER (female = 1) - avg(y) FILTER (female = 0)) AS raw_ratio,
       exp(sum(female_within * y_within) / nullif(sum(female_within ** 2), 0)) AS adjusted_ratio
FROM centred
GROUP BY department
