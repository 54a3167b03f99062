WITH rules(column_name, low, high, whole) AS (VALUES
    ('environment_satisfaction', 1, 4, NULL), ('job_involvement', 1, 4, NULL),
    ('job_satisfaction', 1, 4, NULL), ('relationship_satisfaction', 1, 4, NULL),
    ('work_life_balance', 1, 4, NULL), ('age', 15, 80, NULL), ('distance_from_home', 0, 200, NULL),
    ('education', 1, 5, NULL), ('job_level', 1, 5, NULL), ('monthly_income', 1, 1000000, NULL),
    ('num_companies_worked', 0, 30, NULL), ('performance_rating', 1, 4, NULL),
    ('stock_option_level', 0, 3, NULL), ('total_working_years', 0, 60, NULL),
    ('years_at_company', 0, 60, NULL), ('years_since_last_promotion', 0, 60, NULL),
    ('total_working_years', NULL, NULL, 'age'),
    ('years_at_company', NULL, NULL, 'total_working_years'),
    ('years_in_current_role', NULL, NULL, 'years_at_company'),
    ('years_since_last_promotion', NULL, NULL, 'years_at_company'),
    ('years_with_curr_manager', NULL, NULL, 'years_at_company')
),
cells AS (
    SELECT column_name, try_cast(content AS BIGINT) AS v, periods
    FROM (
        SELECT COLUMNS(*)::TEXT,
               MAP {'age': age, 'total_working_years': total_working_years,
                    'years_at_company': years_at_company} AS periods
        FROM stg_employee_raw
    )
    UNPIVOT (content FOR column_name IN (COLUMNS(* EXCLUDE (periods))))
),
verdicts AS (
    SELECT column_name, coalesce('within_' || whole, 'in_range') AS rule_name,
           if(whole IS NULL, v BETWEEN low AND high, v <= periods[whole]) AS holds
    FROM rules LEFT JOIN cells USING (column_name)
)
SELECT column_name, rule_name, count(holds) AS checked, count(*) FILTER (NOT holds) AS violations,
       100 * violations / nullif(checked, 0) AS violation_pct
FROM verdicts
GROUP BY column_name, rule_name
