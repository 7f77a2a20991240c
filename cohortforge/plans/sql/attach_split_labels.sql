SELECT prediction_id, model_id, p.record_id, dataset, c.record_id IS NOT NULL AS matched, patient_id, split
FROM predictions AS p LEFT JOIN {{temporal_split}} AS c ON p.record_id = c.record_id
