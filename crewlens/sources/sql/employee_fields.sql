-- The data lines of the employee files, split at every comma.
SELECT file_name, string_split(regexp_replace(line_text, '\r$', ''), ',') AS f
FROM employee_csv_lines
WHERE line_no <> 1
