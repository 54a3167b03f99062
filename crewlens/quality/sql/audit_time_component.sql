SELECT employee_movement_id, employee_number, date_movement, date_movement::DATE AS date_only,
       epoch_us(date_movement) - epoch_us(date_only::TIMESTAMP) AS lost_microseconds
FROM legacy_movement
WHERE lost_microseconds > 0
