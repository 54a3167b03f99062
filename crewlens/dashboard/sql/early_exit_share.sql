-- uses: profiles
SELECT *, 100 * leavers / sum(leavers) OVER () AS exit_pct,
       100 * sum(leavers) OVER (ORDER BY stage_no) / sum(leavers) OVER () AS cumulative_pct
FROM (
    SELECT tenure_category,
           list_position(['New Hire (0-1)', 'Early (2-5)', 'Mid (6-10)', 'Senior (11+)', 'Unknown'],
                         tenure_category) AS stage_no,
           count(*) AS leavers
    FROM profiles
    WHERE attrition_flag = 1
    GROUP BY tenure_category
)
