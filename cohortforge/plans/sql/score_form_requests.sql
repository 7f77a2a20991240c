WITH inputs AS MATERIALIZED (SELECT request_id AS id, {{PREDICTORS}} FROM {{fill_form_defaults}})
SELECT id AS request_id, model_id, raw AS proba_raw, calibrated AS proba_good, 1 - calibrated AS proba_poor,
       coalesce((occlusion_site IN {{[POSTERIOR_SITES]}}) != (hemisphere = 'Posterior circulation'), false) AS site_conflict
FROM {{tree_scores}} JOIN inputs USING (id)
