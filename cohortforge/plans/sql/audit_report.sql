WITH cases AS {{temporal_split}}, outcomes AS (
    SELECT subject, cell, count(DISTINCT cell) OVER (PARTITION BY subject) <= 10 AS few
    FROM (SELECT COLUMNS(['sich', 'cerebral_edema', 'nihss_7d', 'mrs90'])::DOUBLE FROM cases)
    UNPIVOT INCLUDE NULLS (cell FOR subject IN (COLUMNS(*)))
), gaps AS (
    SELECT subject, avg((cell IS NULL)::INT) AS fraction
    FROM (SELECT COLUMNS({{[REGISTRY_FIELDS]}})::VARCHAR FROM cases) UNPIVOT INCLUDE NULLS (cell FOR subject IN (COLUMNS(*)))
    GROUP BY ALL ORDER BY fraction DESC, subject LIMIT 20
)
SELECT 'shape' AS section, 'table' AS subject, 'rows' AS metric, NULL::DOUBLE AS level_value, count(*)::DOUBLE AS amount
FROM cases
UNION ALL SELECT 'shape', 'table', 'cols', NULL, 48
UNION ALL SELECT 'missing', subject, 'fraction', NULL, fraction FROM gaps
UNION ALL SELECT 'outcomes', subject, 'count', cell, count(*) FROM outcomes WHERE few GROUP BY subject, cell
UNION ALL SELECT 'outcomes', subject, unnest(['min', 'median', 'max', 'n_missing']), NULL,
                 unnest([min(cell), median(cell), max(cell), count(*) - count(cell)])
FROM outcomes WHERE NOT few GROUP BY subject
UNION ALL SELECT 'violations', rule_name, 'count', NULL, n_offenders FROM {{export_violation_lists}}
WHERE rule_name IN ('ivt_time_present_despite_no_ivt', 'ivt_gt_puncture', 'puncture_gt_recan')
UNION ALL SELECT 'violations', 'duplicate_patient_id', 'count', NULL, count(*) - count(DISTINCT [patient_id]) FROM cases
UNION ALL SELECT 'data_quality', rule_name, 'count', NULL, count(record_id)
FROM unnest(['ivt_gt_puncture', 'puncture_gt_recan', 'aspects_out_of_range', 'mrs_before_out_of_range',
             'mrs90_out_of_range', 'nihss7d_flag_gt_42', 'nihss7d_blanked_gt_99']) AS rules (rule_name)
LEFT JOIN {{violation_log}} USING (rule_name) GROUP BY rule_name
