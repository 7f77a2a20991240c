WITH filled AS (
    SELECT record_id, variable, cell, coalesce(cell, default_level, default_number::VARCHAR) AS completed
    FROM (FROM (SELECT record_id, COLUMNS({{[PREDICTORS]}})::VARCHAR FROM {{temporal_split}})
          UNPIVOT INCLUDE NULLS (cell FOR variable IN ({{PREDICTORS}})))
    JOIN {{training_defaults}} USING (variable)
), wide AS (
    SELECT record_id, {{CATEGORY_PREDICTORS}}, COLUMNS({{[NUMERIC_PREDICTORS]}})::DOUBLE
    FROM filled PIVOT (max(completed) FOR variable IN ({{PREDICTORS}}) GROUP BY record_id)
)
SELECT record_id, n_filled, {{PREDICTORS}}
FROM wide JOIN (SELECT record_id, (count(completed) - count(cell))::INT AS n_filled FROM filled GROUP BY ALL) USING (record_id)
