SELECT count(*) AS row_count, count(date_movement) AS dated_count,
       min(date_movement)::DATE AS first_date, max(date_movement)::DATE AS last_date
FROM legacy_movement
