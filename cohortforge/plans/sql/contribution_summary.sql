SELECT model_id, dataset, feature, count(*) AS n_values, avg(abs(contribution)) AS mean_abs_contribution
FROM {{explanation_entries}} WHERE contribution IS NOT NULL GROUP BY ALL
