WITH checks AS (
    SELECT if(ivt_given = 0, onset_to_ivt_min IS NOT NULL, NULL) AS ivt_time_present_despite_no_ivt,
           count(*) OVER (PARTITION BY patient_id) > 1 AS duplicate_patient_id,
           onset_to_ivt_min > onset_to_puncture_min AS ivt_gt_puncture,
           onset_to_puncture_min > onset_to_recan_min AS puncture_gt_recan,
           aspects > 10 AS aspects_gt10, admission_nihss > 42 AS admission_nihss_gt42,
           nihss_24h > 42 AS nihss_24h_gt42, nihss_7d > 42 AS nihss_7d_gt42
    FROM {{temporal_split}}
)
SELECT rule_name, count(offends) AS n_comparable, count(*) FILTER (offends) AS n_offenders, avg(offends::INT) AS offender_share
FROM checks UNPIVOT INCLUDE NULLS (offends FOR rule_name IN (COLUMNS(*))) GROUP BY ALL
