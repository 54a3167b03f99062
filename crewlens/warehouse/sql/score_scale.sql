-- Every score whose percentage fits decimal(5,2), with that percentage and its labels.
SELECT score, round((score - 1) * 100 / 3, 2)::DECIMAL(5, 2) AS pct,
       CASE score WHEN 1 THEN 'Low' WHEN 2 THEN 'Medium' WHEN 3 THEN 'High' WHEN 4 THEN 'Very High'
       END AS satisfaction,
       CASE score WHEN 1 THEN 'Bad' WHEN 2 THEN 'Good' WHEN 3 THEN 'Better' WHEN 4 THEN 'Best'
       END AS balance
FROM range(-28, 31) AS scores(score)
