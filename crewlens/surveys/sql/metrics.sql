-- The five scores in their usual order.
SELECT * FROM (VALUES
    (1, 'environment_satisfaction', 'Environment Satisfaction'),
    (2, 'job_involvement', 'Job Involvement'),
    (3, 'job_satisfaction', 'Job Satisfaction'),
    (4, 'relationship_satisfaction', 'Relationship Satisfaction'),
    (5, 'work_life_balance', 'Work Life Balance')
) AS scores(metric_no, metric, title)
