WITH scores AS (
    SELECT {model_id: model_id, age_cut: cut,
            age_group: CASE WHEN age IS NULL THEN 'unknown' WHEN age < cut THEN '<' || cut ELSE '≥' || cut END} AS grp,
           y_true AS y, calibrated AS p, y_pred_proba AS ranking
    FROM (SELECT *, unnest([50, 75, 80, 85]) AS cut FROM {{calibrated_predictions}} WHERE usable AND dataset = 'test')
    LEFT JOIN {{temporal_split}} USING (record_id)
)
SELECT grp.model_id, grp.age_cut, grp.age_group, n, n_good / n AS event_rate, mean_predicted, brier, roc_auc AS auc
FROM {{judged_groups}} JOIN (SELECT grp, avg(p) AS mean_predicted FROM scores GROUP BY grp) USING (grp)
