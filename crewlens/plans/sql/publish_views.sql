-- uses: pairs, wave_department_stats, wave_generation_stats
SELECT * FROM (VALUES
    ('vw_employee_analytics', 49, (SELECT count(*) FROM profiles)),
    ('vw_attrition_analysis', 21, (SELECT count(*) FROM profiles WHERE is_placed)),
    ('vw_compensation_analysis', 16, (SELECT count(*) FROM profiles WHERE is_placed)),
    ('vw_pingpong_comparison', 42, (SELECT count(*) FROM pairs)),
    ('vw_pingpong_improvements', 7, (SELECT count(*) FROM pairs)),
    ('vw_pingpong_dept_stats', 14, (SELECT count(*) FROM wave_department_stats)),
    ('vw_pingpong_generation_stats', 10, (SELECT count(*) FROM wave_generation_stats))
) AS views(view_name, column_count, row_count)
