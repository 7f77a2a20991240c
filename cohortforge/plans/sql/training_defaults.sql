SELECT variable, count(cell) AS n_present, median(cell) AS default_number, NULL::VARCHAR AS default_level
FROM {{training_numbers}} GROUP BY variable
UNION ALL
SELECT variable, coalesce(sum(n_train), 0)::BIGINT, NULL,
       first(level_text ORDER BY n_train DESC, level_text) FILTER (n_train > 0)
FROM unnest({{[CATEGORY_PREDICTORS]}}) AS names (variable) LEFT JOIN {{category_codes}} USING (variable) GROUP BY variable
