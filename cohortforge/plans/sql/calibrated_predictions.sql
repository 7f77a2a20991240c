-- Every logged prediction with its calibrated probability, and whether it can be judged.
SELECT predictions.*, y_true IN (0, 1) AND y_pred_proba BETWEEN 0 AND 1 AND NOT isnan(y_pred_proba) AS usable,
       if(y_pred_proba BETWEEN 0 AND 1 AND NOT isnan(y_pred_proba), least(greatest(y_pred_proba, 1e-15), 1 - 1e-15), NULL) AS q,
       1 / (1 + exp(-(coalesce(cal_a, 0) + coalesce(cal_b, 1) * ln(q / (1 - q))))) AS calibrated
FROM predictions LEFT JOIN risk_models USING (model_id)
