-- uses: response_totals
SELECT survey_type, submitted_at::DATE AS survey_date, count(*) AS response_count,
       count(*) FILTER (epoch_us(received_at) - epoch_us(submitted_at) > 86400000000) AS late_count,
       count(*) FILTER (job_satisfaction IN (1, 2)) AS dissatisfied_count,
       avg(job_satisfaction) AS avg_job_sat
FROM response_totals
WHERE submitted_at IS NOT NULL
GROUP BY ALL
