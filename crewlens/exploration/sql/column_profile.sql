WITH described AS (
    SELECT column_name, row_number() OVER ()::INT AS column_no,
           CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' ELSE 'string'
           END AS data_type
    FROM (DESCRIBE stg_employee_raw)
),
cells AS (
    FROM (SELECT COLUMNS(*)::TEXT FROM stg_employee_raw)
    UNPIVOT INCLUDE NULLS (v FOR cell_column IN (COLUMNS(*)))
)
SELECT column_name, column_no, data_type, count(cell_column) AS row_count,
       row_count - count(v) AS null_count, count(DISTINCT v) + sign(null_count) AS distinct_count,
       CASE WHEN distinct_count = 1 THEN 'constant'
           WHEN column_name IN ('attrition', 'gender', 'department', 'marital_status', 'job_role',
                                'job_level', 'job_satisfaction', 'work_life_balance',
                                'performance_rating') THEN 'categorical'
           WHEN data_type = 'string' THEN 'text' ELSE 'numeric'
       END AS column_role,
       min(v) AS sample_value
FROM described LEFT JOIN cells ON cell_column = column_name
GROUP BY column_name, column_no, data_type
