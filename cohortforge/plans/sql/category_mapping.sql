SELECT model_id, variable, raw_label, feature_value AS code, count(*) AS n_votes,
       (sum(count(*)) OVER (PARTITION BY model_id, variable, raw_label))::BIGINT AS n_pairs
FROM {{explanation_entries}} AS e
JOIN (FROM case_records UNPIVOT (raw_label FOR variable IN ({{CATEGORY_PREDICTORS}}))) AS c
  ON e.record_id = c.record_id AND feature = variable
WHERE dataset = 'train' AND variable != 'sex' AND feature_value IS NOT NULL
GROUP BY model_id, variable, raw_label, feature_value
QUALIFY row_number() OVER (PARTITION BY model_id, variable, raw_label ORDER BY count(*) DESC, feature_value) = 1
