SELECT model_id,
       (row_number() OVER (PARTITION BY model_id ORDER BY round(mean_abs_contribution, 12) DESC, feature))::INT AS rank_no,
       feature, mean_abs_contribution
FROM {{contribution_summary}} WHERE dataset = 'test' QUALIFY rank_no <= 30
