SELECT subset, count(record_id) AS n_patients,
       count(*) FILTER (mrs90 IN (0, 1, 2, 3, 4, 5, 6)) AS mrs90_available_n,
       mrs90_available_n / nullif(n_patients, 0) AS mrs90_available_pct,
       n_patients - mrs90_available_n AS mrs90_missing_n,
       mrs90_missing_n / nullif(n_patients, 0) AS mrs90_missing_pct
FROM unnest(['overall', 'train', 'test']) AS subsets (subset) LEFT JOIN {{temporal_split}} ON subset IN ('overall', split)
GROUP BY subset
