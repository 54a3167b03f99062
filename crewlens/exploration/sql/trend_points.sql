-- The points of those plots.
-- uses: trend_plots
SELECT * FROM (
    SELECT unnest([1, 2, 3, 4]) AS plot_no,
           unnest([total_working_years, years_with_curr_manager, years_at_company,
                   years_in_current_role])::DOUBLE AS px,
           unnest([monthly_income, years_at_company, years_in_current_role,
                   years_since_last_promotion])::DOUBLE AS py
    FROM stg_employee_raw
    WHERE attrition = 'No'
)
WHERE px IS NOT NULL AND py IS NOT NULL
