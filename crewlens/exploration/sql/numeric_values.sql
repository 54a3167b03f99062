-- One row per cohort member and numeric variable.
-- uses: cohorts
SELECT cohort, row_no, target, income, variable, v
FROM (
    SELECT *, row_number() OVER () AS row_no, (attrition = 'Yes')::INT AS target,
           monthly_income AS income
    FROM cohorts
)
UNPIVOT INCLUDE NULLS (v FOR variable IN (
    age, daily_rate, distance_from_home, education, employee_number, environment_satisfaction,
    hourly_rate, job_involvement, monthly_income, monthly_rate, num_companies_worked,
    percent_salary_hike, relationship_satisfaction, stock_option_level, total_working_years,
    training_times_last_year, years_at_company, years_in_current_role,
    years_since_last_promotion, years_with_curr_manager))
