WITH cases AS {{temporal_split}}
SELECT 'ivt_gt_puncture' AS rule_name, record_id, patient_id, onset_to_puncture_min AS observed
FROM cases WHERE onset_to_ivt_min > onset_to_puncture_min
UNION ALL SELECT 'puncture_gt_recan', record_id, patient_id, onset_to_recan_min
FROM cases WHERE onset_to_puncture_min > onset_to_recan_min
UNION ALL SELECT 'aspects_out_of_range', record_id, patient_id, aspects FROM cases WHERE aspects NOT BETWEEN 0 AND 10
UNION ALL SELECT 'mrs_before_out_of_range', record_id, patient_id, mrs_before
FROM cases WHERE mrs_before NOT IN (0, 1, 2, 3, 4, 5, 6)
UNION ALL SELECT 'mrs90_out_of_range', record_id, patient_id, mrs90 FROM cases WHERE mrs90 NOT IN (0, 1, 2, 3, 4, 5, 6)
UNION ALL SELECT 'nihss7d_flag_gt_42', record_id, patient_id, nihss_7d FROM cases WHERE nihss_7d > 42
UNION ALL SELECT 'nihss7d_blanked_gt_99', record_id, patient_id, nihss_7d FROM cases WHERE nihss_7d > 99
