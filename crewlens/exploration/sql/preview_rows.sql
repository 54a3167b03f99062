WITH ends AS (
    (SELECT 'head' AS side, * FROM stg_employee_raw ORDER BY ALL ASC NULLS LAST LIMIT 6)
    UNION ALL
    (SELECT 'tail' AS side, * FROM stg_employee_raw ORDER BY ALL DESC NULLS FIRST LIMIT 6)
)
SELECT side, row_number() OVER (PARTITION BY side ORDER BY ends)::INT AS rank_no, * EXCLUDE (side)
FROM ends
