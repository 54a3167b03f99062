-- uses: employee_fields
WITH records AS (
    SELECT [nullif(nullif(x, ''), 'NA') FOR x IN f] AS r FROM employee_fields WHERE len(f) = 35
),
cells AS (SELECT DISTINCT generate_subscripts(r, 1) AS column_no, unnest(r) FROM records),
constants AS (SELECT column_no FROM cells GROUP BY column_no HAVING count(*) = 1)
SELECT count(*) AS row_count,
       coalesce(sum(35 - list_count(r)), 0)::BIGINT AS missing_cells,
       count(*) - count(DISTINCT r) AS duplicate_rows,
       (SELECT count(*)::INT FROM constants) AS constant_columns,
       count(*) FILTER (r[2] = 'Yes') AS leavers,
       count(*) FILTER (r[2] = 'No') AS stayers,
       round_even(10000 * leavers / nullif(count(r[2]), 0), 0) / 100 AS attrition_pct
FROM records
