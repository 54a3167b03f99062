-- Each employee under each dimension that a page groups by.
-- uses: profiles
SELECT unnest(['overall', 'department', 'job_role', 'job_level', 'gender', 'generation', 'age_band',
               'tenure_category']) AS dimension,
       unnest(['all', department, job_role_name, job_level::TEXT, gender, generation, age_band,
               tenure_category]) AS segment,
       *
FROM profiles
