-- uses: active
SELECT compensation_level_label, count(*) AS headcount,
       100 * count(*) / sum(count(*)) OVER () AS share_pct,
       min(monthly_income) AS min_income, max(monthly_income) AS max_income
FROM active
GROUP BY compensation_level_label
