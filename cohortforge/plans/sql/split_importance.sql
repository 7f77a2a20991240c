SELECT model_id, feature, count(tree_id) AS importance, count(DISTINCT tree_id) AS n_trees,
       (row_number() OVER (PARTITION BY model_id ORDER BY count(tree_id) DESC, place))::INT AS rank_no
FROM (SELECT model_id, unnest(features) AS feature, generate_subscripts(features, 1) AS place FROM risk_models)
LEFT JOIN (SELECT model_id, tree_id, unnest(nodes).feature AS feature FROM model_trees) USING (model_id, feature)
GROUP BY model_id, feature, place
