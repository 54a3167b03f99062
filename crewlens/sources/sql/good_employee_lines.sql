-- The employee lines that fit the declared schema, typed.
-- uses: employee_fields
WITH converted AS (
    SELECT list_transform(f, lambda x: nullif(x, '')) AS s,
           list_transform(f, lambda x:
               CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN try_cast(x AS BIGINT) END) AS n
    FROM employee_fields
    WHERE len(f) = 35
),
good AS MATERIALIZED (
    SELECT * FROM converted
    WHERE list_bool_and([
        i IN (2, 3, 5, 8, 12, 16, 18, 22, 23) OR s[i] IS NULL
            OR (i = 10 AND n[i] IS NOT NULL) OR try_cast(n[i] AS INT) IS NOT NULL
        FOR i IN range(1, 36)])
)
SELECT n[1]::INT AS age, s[2] AS attrition, s[3] AS business_travel, n[4]::INT AS daily_rate,
       s[5] AS department, n[6]::INT AS distance_from_home, n[7]::INT AS education,
       s[8] AS education_field, n[9]::INT AS employee_count, n[10] AS employee_number,
       n[11]::INT AS environment_satisfaction, s[12] AS gender, n[13]::INT AS hourly_rate,
       n[14]::INT AS job_involvement, n[15]::INT AS job_level, s[16] AS job_role,
       n[17]::INT AS job_satisfaction, s[18] AS marital_status, n[19]::INT AS monthly_income,
       n[20]::INT AS monthly_rate, n[21]::INT AS num_companies_worked, s[22] AS over18,
       s[23] AS over_time, n[24]::INT AS percent_salary_hike, n[25]::INT AS performance_rating,
       n[26]::INT AS relationship_satisfaction, n[27]::INT AS standard_hours,
       n[28]::INT AS stock_option_level, n[29]::INT AS total_working_years,
       n[30]::INT AS training_times_last_year, n[31]::INT AS work_life_balance,
       n[32]::INT AS years_at_company, n[33]::INT AS years_in_current_role,
       n[34]::INT AS years_since_last_promotion, n[35]::INT AS years_with_curr_manager
FROM good
