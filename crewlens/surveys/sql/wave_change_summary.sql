-- uses: initiative_impact
SELECT pair_count, improved, unchanged, deteriorated,
       try_cast(delta::DECIMAL(38, 17) AS DECIMAL(5, 2)) AS avg_change
FROM initiative_impact
WHERE metric = 'Environment Satisfaction'
