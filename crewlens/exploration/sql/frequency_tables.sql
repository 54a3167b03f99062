-- uses: cohorts
WITH counts AS (
    SELECT cohort, variable, category, count(*) AS n,
           CASE WHEN variable IN ('job_level', 'job_satisfaction', 'work_life_balance',
                                  'performance_rating') THEN try_cast(category AS INT)
           END AS code
    FROM (SELECT COLUMNS(*)::TEXT FROM cohorts)
    UNPIVOT (category FOR variable IN (
        attrition, gender, department, marital_status, job_role, job_level, job_satisfaction,
        work_life_balance, performance_rating))
    GROUP BY cohort, variable, category
)
SELECT cohort, variable, category, n,
       round_even(10000 * n / sum(n) OVER (PARTITION BY cohort, variable), 0) / 100 AS pct,
       row_number() OVER (own ORDER BY code, category)::INT AS category_no,
       row_number() OVER (own ORDER BY n DESC, code, category)::INT AS rank_no
FROM counts
WINDOW own AS (PARTITION BY cohort, variable)
