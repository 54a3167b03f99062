-- uses: pairs
WITH valid AS (
    SELECT *, unnest(['improved', 'deteriorated']) AS direction
    FROM pairs
    WHERE len(list_filter(list_concat(a, b), lambda x: x BETWEEN 1 AND 4)) = 10
)
SELECT direction,
       row_number() OVER (
           PARTITION BY direction
           ORDER BY if(direction = 'improved', -total, total), employee_number, d)::INT AS rank_no,
       employee_number, department_name, job_role_name,
       d[1]::INT AS env_sat_delta, d[2]::INT AS job_inv_delta, d[3]::INT AS job_sat_delta,
       d[4]::INT AS rel_sat_delta, d[5]::INT AS wlb_delta, total::INT AS total_delta
FROM valid
QUALIFY rank_no <= 10
