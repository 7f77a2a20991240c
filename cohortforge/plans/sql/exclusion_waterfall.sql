WITH charged AS (SELECT {{exclusion_step}} AS step FROM {{temporal_split}})
SELECT step_no, rule_name,
       (SELECT count(*) FROM charged WHERE step = step_no) AS n_removed,
       (SELECT count(*) FROM charged WHERE step <= step_no) AS total_removed,
       (SELECT count(*) FROM charged WHERE step IS NULL OR step > step_no) AS rows_left
FROM (VALUES (1, 'ivt_gt_puncture'), (2, 'puncture_gt_recan'), (3, 'aspects_gt10'), (4, 'nihss_24h_gt42'),
             (5, 'nihss_7d_gt42')) AS steps (step_no, rule_name)
