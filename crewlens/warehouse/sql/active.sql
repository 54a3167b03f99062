-- The employees who have not left.
-- uses: profiles
SELECT * FROM profiles WHERE attrition_flag = 0
