SELECT variable, level_text, (row_number() OVER (PARTITION BY variable ORDER BY level_text) - 1)::INT AS code,
       count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
FROM {{modeling_dataset}} UNPIVOT (level_text FOR variable IN ({{CATEGORY_PREDICTORS}}))
GROUP BY variable, level_text
