-- uses: column_profile
SELECT column_name, null_count, (sum(null_count) OVER ())::BIGINT AS missing_cells
FROM column_profile
WHERE null_count > 0
