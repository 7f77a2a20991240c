SELECT variable, regexp_replace(variable, '_missing$', '') AS base_variable,
       if(variable IN {{[CATEGORIES]}} OR variable IN {{[ONSET]}}, 'categorical_or_text', 'numeric') AS kind,
       ends_with(variable, '_missing') AS is_missing_indicator, variable IN {{[CLINICAL]}} AS has_missing_flag,
       variable IN {{[PRODUCTS]}} AS is_interaction, is_interaction OR base_variable IN {{[PREDICTORS]}} AS is_candidate,
       list_contains((SELECT features FROM risk_models ORDER BY trained_at DESC, model_id DESC LIMIT 1), variable)
           AS used_in_final_model,
       coalesce(direction, 0) AS monotone_sign
FROM (
    FROM (SELECT count(COLUMNS(* EXCLUDE (record_id, centre_id, patient_id, split))) FROM {{case_features}})
    UNPIVOT (n FOR variable IN (COLUMNS(*)))
) LEFT JOIN {{monotone_signs}} ON feature = regexp_replace(variable, '_missing$', '')
