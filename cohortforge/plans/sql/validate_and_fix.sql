SELECT record_id, onset_to_ivt_min,
       if(c.onset_to_ivt_min > c.onset_to_puncture_min, NULL, c.onset_to_puncture_min) AS onset_to_puncture_min,
       if(c.onset_to_puncture_min > c.onset_to_recan_min, NULL, c.onset_to_recan_min) AS onset_to_recan_min,
       if(c.aspects BETWEEN 0 AND 10, c.aspects, NULL) AS aspects,
       if(c.mrs_before IN (0, 1, 2, 3, 4, 5, 6), c.mrs_before, NULL)::INT AS mrs_before,
       if(c.mrs90 IN (0, 1, 2, 3, 4, 5, 6), c.mrs90, NULL)::INT AS mrs90,
       if(c.nihss_7d > 99, NULL, c.nihss_7d) AS nihss_7d,
       coalesce(c.nihss_7d > 42, false) AS nihss_7d_flag,
       coalesce(blanked.n, 0)::INT AS n_blanked
FROM {{temporal_split}} AS c
LEFT JOIN (
    SELECT record_id, count(*) AS n FROM {{violation_log}} WHERE rule_name != 'nihss7d_flag_gt_42' GROUP BY ALL
) AS blanked USING (record_id)
