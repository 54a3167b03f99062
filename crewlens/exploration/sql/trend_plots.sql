-- The stayers' four scatter plots.
SELECT * FROM (VALUES
    (1, 'total_working_years', 'monthly_income'),
    (2, 'years_with_curr_manager', 'years_at_company'),
    (3, 'years_at_company', 'years_in_current_role'),
    (4, 'years_in_current_role', 'years_since_last_promotion')
) AS plots(plot_no, x_variable, y_variable)
