-- One row per active employee and score.
-- uses: active
SELECT employee_number, performance_rating, metric, score
FROM active
UNPIVOT INCLUDE NULLS (score FOR metric IN (
    environment_satisfaction, job_involvement, job_satisfaction, relationship_satisfaction,
    work_life_balance))
