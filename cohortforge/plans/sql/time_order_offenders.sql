WITH cases AS {{temporal_split}}, pairs (rule_name, record_id, patient_id, first_min, second_min) AS (
    SELECT 'ivt_gt_puncture', record_id, patient_id, onset_to_ivt_min, onset_to_puncture_min FROM cases
    UNION ALL SELECT 'puncture_gt_recan', record_id, patient_id, onset_to_puncture_min, onset_to_recan_min FROM cases
)
SELECT rule_name, (row_number() OVER (PARTITION BY rule_name ORDER BY first_min - second_min DESC, record_id))::INT AS rank_no,
       record_id, patient_id, first_min, second_min, first_min - second_min AS delta_min,
       avg((first_min > second_min)::INT) OVER (PARTITION BY rule_name) AS offender_share
FROM pairs WHERE first_min - second_min IS NOT NULL
QUALIFY rank_no <= 20 AND delta_min > 0
