SELECT variable, regexp_replace(variable, '_missing$', '') AS base_variable,
       ends_with(variable, '_missing') AS is_missing_indicator, variable IN {{[CLINICAL]}} AS has_missing_flag,
       avg(gap) AS missing_overall_pct, avg(gap) FILTER (split = 'train') AS missing_train_pct,
       avg(gap) FILTER (split = 'test') AS missing_test_pct,
       CASE WHEN ends_with(variable, '_missing') THEN 'missing_indicator'
            WHEN variable IN {{[CLINICAL]}} THEN 'modeled_with_missing_flag'
            ELSE 'direct_input_with_NaNs' END AS handling_strategy
FROM (
    SELECT split, (COLUMNS(* EXCLUDE (record_id, centre_id, patient_id, split, {{PRODUCTS}})) IS NULL)::INT
    FROM {{case_features}}
) UNPIVOT (gap FOR variable IN (COLUMNS(* EXCLUDE (split))))
GROUP BY variable
