WITH requests AS (SELECT DISTINCT request_id, answers FROM form_requests), last_answers AS (
    SELECT request_id, answer.field_name AS variable, answer.entered, true AS is_set
    FROM (SELECT request_id, unnest(answers) AS answer, generate_subscripts(answers, 1) AS place FROM requests)
    QUALIFY place = max(place) OVER (PARTITION BY request_id, answer.field_name)
), cells AS (
    SELECT request_id, f.variable, is_set, CASE
        WHEN is_set IS NULL THEN coalesce(default_level, default_number::VARCHAR)
        WHEN f.variable IN {{[CATEGORIES]}} THEN known.level_text
        WHEN f.variable IN {{[BINARIES]}} THEN if(entered IN ('0', '1'), entered, NULL)
        WHEN regexp_full_match(entered, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(entered AS DOUBLE)) THEN entered END AS completed
    FROM (SELECT request_id, unnest({{[PREDICTORS]}}) AS variable FROM requests) AS f
    JOIN {{training_defaults}} USING (variable)
    LEFT JOIN last_answers USING (request_id, variable)
    LEFT JOIN {{category_codes}} AS known ON known.variable = f.variable AND level_text = entered AND n_train > 0
), wide AS (
    SELECT request_id, {{CATEGORY_PREDICTORS}}, COLUMNS({{[NUMERIC_PREDICTORS]}})::DOUBLE
    FROM cells PIVOT (max(completed) FOR variable IN ({{PREDICTORS}}) GROUP BY request_id)
)
SELECT request_id, n_set, {{PREDICTORS}}
FROM (SELECT * EXCLUDE ({{DRUG_DETAILS}}), if(ivt_given = 1, COLUMNS({{[DRUG_DETAILS]}}), NULL) FROM wide)
JOIN (SELECT request_id, count(is_set)::INT AS n_set FROM cells GROUP BY ALL) USING (request_id)
