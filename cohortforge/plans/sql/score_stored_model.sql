WITH inputs AS (SELECT record_id AS id, {{PREDICTORS}} FROM {{temporal_split}})
SELECT id AS record_id, model_id, log_odds, raw AS y_pred_proba, (raw >= 0.5)::INT AS y_pred_label FROM {{tree_scores}}
