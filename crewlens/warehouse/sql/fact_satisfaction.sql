-- Without the surrogate key, whose order is free.
-- uses: profiles
SELECT employee_number, job_satisfaction, environment_satisfaction, relationship_satisfaction,
       work_life_balance, job_satisfaction_pct, environment_satisfaction_pct,
       environment_satisfaction_label, relationship_satisfaction_label, work_life_balance_label
FROM profiles
