-- One row per logged explanation and feature of its model; missing entries are null.
SELECT explanation_id, model_id, record_id, dataset, place, feature,
       if(isnan(feature_values[place]), NULL, feature_values[place]) AS feature_value,
       if(isnan(contributions[place]), NULL, contributions[place]) AS contribution
FROM explanations
JOIN (SELECT model_id, unnest(features) AS feature, generate_subscripts(features, 1) AS place FROM risk_models) USING (model_id)
