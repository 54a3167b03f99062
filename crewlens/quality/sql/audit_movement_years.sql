-- uses: profiles
SELECT employee_movement_id, employee_number, attrition_flag, m.years_since_last_promotion,
       m.date_movement::DATE AS date_movement,
       coalesce((2026 - year(m.date_movement))::TEXT, 'NULL (Attrition)') AS computed_years,
       2026 - year(m.date_movement) = m.years_since_last_promotion AS is_consistent
FROM legacy_movement AS m JOIN profiles USING (employee_number)
