-- uses: profiles
WITH tenures AS (
    SELECT *, count(*) OVER (PARTITION BY department ORDER BY years_at_company DESC) AS at_risk
    FROM profiles
    WHERE years_at_company >= 0
),
steps AS (
    SELECT department, years_at_company, at_risk, sum(attrition_flag)::BIGINT AS leavers
    FROM tenures
    GROUP BY ALL
)
SELECT *,
       product(1 - leavers / at_risk) OVER (PARTITION BY department ORDER BY years_at_company)
           AS retention
FROM steps
