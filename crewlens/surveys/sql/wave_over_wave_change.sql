-- uses: response_totals
WITH latest AS (
    FROM response_totals
    WHERE employee_number IS NOT NULL AND survey_type IS NOT NULL AND submitted_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY employee_number, survey_type ORDER BY submitted_at DESC, response_id DESC) = 1
),
compared AS (
    SELECT *, lag(survey_type) OVER waves AS previous_survey_type,
           total - lag(total) OVER waves AS change
    FROM latest
    WINDOW waves AS (PARTITION BY employee_number ORDER BY survey_type)
)
SELECT employee_number, survey_type, response_id, try_cast(total AS INT) AS total_score,
       previous_survey_type, try_cast(change AS INT) AS total_delta,
       CASE WHEN change > 0 THEN 'Improved' WHEN change < 0 THEN 'Deteriorated'
           WHEN previous_survey_type IS NOT NULL THEN 'No Change'
       END AS improvement_status
FROM compared
