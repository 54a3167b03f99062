-- The survey lines that fit the declared schema, typed.
-- uses: survey_fields
SELECT try_cast(f[1] AS BIGINT) AS employee_number,
       try_cast(f[2] AS INT) AS environment_satisfaction,
       try_cast(f[3] AS INT) AS job_involvement,
       try_cast(f[4] AS INT) AS job_satisfaction,
       try_cast(f[5] AS INT) AS relationship_satisfaction,
       try_cast(f[6] AS INT) AS work_life_balance,
       try_strptime(f[7], '%d/%m/%Y')::DATE AS datasurvey
FROM survey_fields
WHERE regexp_full_match(
          array_to_string(f, ','), '(([+-]?[0-9]+)?,){6}([0-9]{2}/[0-9]{2}/[0-9]{4})?')
  AND (f[1] = '' OR employee_number IS NOT NULL)
  AND list_bool_and([x = '' OR try_cast(x AS INT) IS NOT NULL FOR x IN f[2:6]])
  AND (f[7] = '' OR year(datasurvey) > 0)
