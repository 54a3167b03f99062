-- Each pulse response once, with the sum of its scores.
SELECT DISTINCT *,
       environment_satisfaction::BIGINT + job_involvement + job_satisfaction
           + relationship_satisfaction + work_life_balance AS total
FROM pulse_responses
