-- Widths and edges are worked out in whole hundredths, which is exact for integer columns.
WITH points AS (
    SELECT variable, v::BIGINT AS v
    FROM stg_employee_raw UNPIVOT (v FOR variable IN (age, monthly_income, years_at_company))
),
spans AS (
    SELECT variable, 100 * min(v) AS low, 100 * max(v) AS high, avg(v) AS mean, median(v) AS median,
           pow(10, length(((high - low) // 15)::TEXT) - 1)::BIGINT AS unit,
           unit * CASE WHEN high - low <= 21 * unit THEN 1 WHEN high - low <= 42 * unit THEN 2
               WHEN high - low <= 105 * unit THEN 5 ELSE 10 END AS width
    FROM points
    GROUP BY variable
),
bins AS (
    SELECT *, floor(low / width)::BIGINT * width AS origin,
           unnest(generate_series(1, greatest(ceil(high / width) - floor(low / width), 1)::BIGINT))
               AS bin_no
    FROM spans
),
edges AS (
    SELECT *, origin + (bin_no - 1) * width AS lo,
           if(low = high, low, origin + bin_no * width) AS hi
    FROM bins
)
SELECT variable, bin_no::INT AS bin_no, lo / 100 AS lower_edge, hi / 100 AS upper_edge,
       count(*) FILTER ((100 * v > lo OR bin_no = 1) AND 100 * v <= hi) AS n, mean, median
FROM edges JOIN points USING (variable)
GROUP BY variable, bin_no, lo, hi, mean, median
