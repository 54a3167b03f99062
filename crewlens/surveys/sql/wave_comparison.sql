-- uses: pairs, score_scale
WITH described AS (
    SELECT *,
           (SELECT map(list(score), list(satisfaction)) FROM score_scale) AS words,
           (SELECT map(list(score), list(balance)) FROM score_scale) AS balance_words,
           (SELECT map(list(score), list(pct)) FROM score_scale) AS pct
    FROM pairs
)
SELECT employee_number, age, age_band, gender, marital_status, generation, department_name,
       job_role_name, job_level, job_level_label, is_manager,
       b[1] AS env_sat_before, b[2] AS job_inv_before, b[3] AS job_sat_before,
       b[4] AS rel_sat_before, b[5] AS wlb_before,
       a[1] AS env_sat_after, a[2] AS job_inv_after, a[3] AS job_sat_after,
       a[4] AS rel_sat_after, a[5] AS wlb_after,
       try_cast(d[1] AS INT) AS env_sat_delta, try_cast(d[2] AS INT) AS job_inv_delta,
       try_cast(d[3] AS INT) AS job_sat_delta, try_cast(d[4] AS INT) AS rel_sat_delta,
       try_cast(d[5] AS INT) AS wlb_delta,
       coalesce(words[b[1]], 'Unknown') AS env_sat_label_before,
       coalesce(words[a[1]], 'Unknown') AS env_sat_label_after,
       coalesce(words[b[2]], 'Unknown') AS job_inv_label_before,
       coalesce(words[a[2]], 'Unknown') AS job_inv_label_after,
       coalesce(words[b[3]], 'Unknown') AS job_sat_label_before,
       coalesce(words[a[3]], 'Unknown') AS job_sat_label_after,
       coalesce(words[b[4]], 'Unknown') AS rel_sat_label_before,
       coalesce(words[a[4]], 'Unknown') AS rel_sat_label_after,
       coalesce(balance_words[b[5]], 'Unknown') AS wlb_label_before,
       coalesce(balance_words[a[5]], 'Unknown') AS wlb_label_after,
       pct[b[1]] AS env_sat_pct_before, pct[a[1]] AS env_sat_pct_after,
       pct[a[1]] - pct[b[1]] AS env_sat_pct_delta,
       pct[b[3]] AS job_sat_pct_before, pct[a[3]] AS job_sat_pct_after,
       pct[a[3]] - pct[b[3]] AS job_sat_pct_delta
FROM described
