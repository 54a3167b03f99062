-- uses: employee_fields
WITH header AS (
    SELECT string_split(regexp_replace(line_text, '^\x{FEFF}|\r$', '', 'g'), ',') AS names
    FROM employee_csv_lines WHERE line_no = 1 ORDER BY line_id LIMIT 1
),
named AS (
    SELECT generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name FROM header
),
cells AS (
    SELECT generate_subscripts(f, 1) AS cell_no, nullif(nullif(unnest(f), ''), 'NA') AS v
    FROM employee_fields
    WHERE len(f) = (SELECT len(names) FROM header)
),
shaped AS (
    SELECT *, regexp_full_match(v, '[+-]?[0-9]+') AS is_whole,
           regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_number
    FROM cells
)
SELECT column_no, column_name,
       CASE count(v)
           WHEN 0 THEN 'string'
           WHEN count(try_cast(v AS INT)) FILTER (is_whole) THEN 'int'
           WHEN count(try_cast(v AS BIGINT)) FILTER (is_whole) THEN 'bigint'
           WHEN count(v) FILTER (is_number) THEN 'double'
           ELSE 'string'
       END AS inferred_type,
       count(cell_no) - count(v) AS missing_count,
       count(v) AS value_count
FROM named LEFT JOIN shaped ON cell_no = column_no
GROUP BY column_no, column_name
