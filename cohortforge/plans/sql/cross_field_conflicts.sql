SELECT record_id, rule_name, centre_id
FROM (
    SELECT record_id, centre_id,
           occlusion_site IN {{[POSTERIOR_SITES]}} AND hemisphere != 'Posterior circulation' AS posterior_site_other_side,
           occlusion_site NOT IN {{[POSTERIOR_SITES]}} AND hemisphere = 'Posterior circulation' AS other_site_posterior_side,
           ivt_given = 0 AND onset_to_ivt_min IS NOT NULL AS time_without_ivt,
           ivt_given = 0 AND thrombolytics != 'No finding' AS drug_without_ivt,
           ivt_given = 0 AND ivt_different_hospital != 'No finding' AS hospital_without_ivt
    FROM {{temporal_split}}
) UNPIVOT (broken FOR rule_name IN (
    posterior_site_other_side, other_site_posterior_side, time_without_ivt, drug_without_ivt, hospital_without_ivt
))
WHERE broken
