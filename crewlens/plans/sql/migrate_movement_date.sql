SELECT * REPLACE (date_movement::DATE AS date_movement) FROM legacy_movement
