-- uses: file_employees, good_survey_lines
WITH totals AS (
    SELECT department AS department_name,
           s.environment_satisfaction::BIGINT + s.job_involvement + s.job_satisfaction
               + s.relationship_satisfaction + s.work_life_balance
               - e.environment_satisfaction - e.job_involvement - e.job_satisfaction
               - e.relationship_satisfaction - e.work_life_balance AS total
    FROM file_employees AS e JOIN good_survey_lines AS s USING (employee_number)
    WHERE lower(rtrim(attrition, ' ')) IS DISTINCT FROM 'yes' AND datasurvey IS NOT NULL
      AND department IS NOT NULL AND job_role IS NOT NULL AND job_level IS NOT NULL
)
SELECT department_name, count(*) AS pair_count, count(*) FILTER (total > 0) AS improved,
       count(*) FILTER (total < 0) AS deteriorated,
       count(*) FILTER (coalesce(total, 0) = 0) AS no_change, avg(total) AS avg_total_delta
FROM totals
GROUP BY department_name
