WITH listed AS (
    SELECT model_id, position_no, feature, CASE
        WHEN feature IN {{[PREDICTORS]}} THEN 'predictor'
        WHEN feature IN {{[PRODUCTS]}} THEN 'product'
        WHEN regexp_replace(feature, '_missing$', '') IN {{[PREDICTORS]}} THEN 'indicator'
        WHEN regexp_replace(feature, '_missing$', '') IN {{[LATER_COLUMNS]}} THEN 'leak'
        ELSE 'unknown' END AS origin
    FROM (SELECT model_id, generate_subscripts(features, 1)::INT AS position_no, unnest(features) AS feature FROM risk_models)
), supply AS (
    FROM (SELECT count(COLUMNS(*)) FROM {{case_features}}) UNPIVOT (n FOR feature IN (COLUMNS(*)))
)
SELECT listed.*, if(origin = 'unknown', NULL, n) AS n_present, coalesce(direction, 0) AS monotone_sign,
       bool_and(origin NOT IN ('leak', 'unknown')) OVER (PARTITION BY model_id) AS model_ready
FROM listed LEFT JOIN supply USING (feature) LEFT JOIN {{monotone_signs}} USING (feature)
