SELECT model_id, feature, feature_value, count(*) AS n_values, avg(contribution) AS mean_contribution,
       min(contribution) AS min_contribution, max(contribution) AS max_contribution
FROM {{explanation_entries}} JOIN {{contribution_top30}} USING (model_id, feature)
WHERE rank_no = 1 AND dataset = 'test' AND contribution IS NOT NULL
GROUP BY ALL
