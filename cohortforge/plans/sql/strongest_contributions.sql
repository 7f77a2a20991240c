SELECT explanation_id, (row_number() OVER (PARTITION BY explanation_id ORDER BY abs(contribution) DESC, place))::INT AS rank_no,
       record_id, feature, feature_value, contribution
FROM {{explanation_entries}} WHERE contribution IS NOT NULL QUALIFY rank_no <= 20
