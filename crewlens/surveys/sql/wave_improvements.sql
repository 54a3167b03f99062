-- uses: pairs
SELECT employee_number, age, gender, department_name, job_role_name,
       try_cast(total AS INT) AS total_delta, improvement_status
FROM pairs
