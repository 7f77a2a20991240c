WITH scores AS (
    SELECT {model_id: model_id, dataset: dataset} AS grp, y_true AS y, y_pred_proba AS p, y_pred_proba AS ranking
    FROM predictions WHERE y_true IN (0, 1) AND y_pred_proba BETWEEN 0 AND 1 AND NOT isnan(y_pred_proba)
)
SELECT grp.*, * EXCLUDE (grp) FROM {{judged_groups}}
