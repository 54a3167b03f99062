-- Headcounts come straight from the states in force, not from adding up the movements.
-- uses: employee_states
WITH counting AS (
    FROM employee_states
    WHERE change_id IS NULL OR changed_at > TIMESTAMP '2026-01-22'
    QUALIFY row_number() OVER (PARTITION BY employee_number, changed_at ORDER BY change_id DESC) = 1
),
steps AS (
    SELECT *, if(change_id IS NULL, DATE '2025-12-01', date_trunc('month', changed_at)) AS began,
           coalesce(date_trunc('month', lead(changed_at) OVER life), 'infinity') AS ended,
           coalesce(lag(status) OVER life = 'active', false) AS was_active,
           lag(department) OVER life AS old_department
    FROM counting
    WINDOW life AS (PARTITION BY employee_number ORDER BY changed_at)
),
grid AS (
    SELECT unit, unnest(generate_series(
        TIMESTAMP '2026-01-01', (SELECT max(changed_at) FROM counting), INTERVAL 1 MONTH)) AS m
    FROM (SELECT DISTINCT department AS unit FROM counting WHERE status = 'active')
),
seen AS (
    SELECT *, status = 'active' AND (department IS NOT DISTINCT FROM unit) AS is_in,
           was_active AND (old_department IS NOT DISTINCT FROM unit) AS was_in
    FROM grid JOIN steps
        ON (department IS NOT DISTINCT FROM unit) OR (old_department IS NOT DISTINCT FROM unit)
)
SELECT m::DATE AS month_start, unit AS department,
       count(*) FILTER (is_in AND began < m AND ended >= m) AS opening_headcount,
       count(*) FILTER (began = m AND is_in AND NOT was_active) AS hires,
       count(*) FILTER (began = m AND is_in AND was_active AND NOT was_in) AS transfers_in,
       count(*) FILTER (began = m AND was_in AND status = 'active' AND NOT is_in) AS transfers_out,
       count(*) FILTER (began = m AND was_in AND status = 'left') AS exits,
       count(*) FILTER (began = m AND was_in AND status = 'erased') AS erasures,
       count(*) FILTER (is_in AND began <= m AND ended > m) AS closing_headcount,
       200 * exits / nullif(opening_headcount + closing_headcount, 0) AS turnover_pct
FROM seen
GROUP BY m, unit
