-- uses: metrics, pair_scores
SELECT metric, score_before, score_after, count(*) AS pair_count,
       count(*) / sum(count(*)) OVER (PARTITION BY metric, score_before) AS share
FROM pair_scores JOIN metrics USING (metric_no)
WHERE score_before BETWEEN 1 AND 4 AND score_after BETWEEN 1 AND 4
GROUP BY metric, score_before, score_after
