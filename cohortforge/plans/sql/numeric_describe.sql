SELECT variable, count(cell) AS n_present, count(*) - count(cell) AS n_missing, avg(cell) AS mean_value,
       stddev_samp(cell) AS sd, min(cell) AS min_value, quantile_cont(cell, 0.25) AS q25, quantile_cont(cell, 0.5) AS q50,
       quantile_cont(cell, 0.75) AS q75, max(cell) AS max_value
FROM {{temporal_split}} UNPIVOT INCLUDE NULLS (cell FOR variable IN (age, aspects, bmi, cholesterol, glycemia, nihss_7d, mrs90))
GROUP BY variable
