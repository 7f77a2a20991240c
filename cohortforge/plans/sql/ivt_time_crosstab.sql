SELECT flags.ivt_given, count(onset_to_ivt_min) AS n_with_time, count(record_id) - n_with_time AS n_without_time,
       n_with_time / nullif(count(record_id), 0) AS present_rate
FROM (VALUES (0), (1)) AS flags (ivt_given) LEFT JOIN {{temporal_split}} USING (ivt_given)
GROUP BY flags.ivt_given
