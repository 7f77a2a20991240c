SELECT prediction_id, model_id, calibrated AS proba_good, 1 - calibrated AS proba_poor,
       if(calibrated IS NULL, NULL, y_pred_proba >= 0.5)::INT AS y_pred_label
FROM {{calibrated_predictions}}
