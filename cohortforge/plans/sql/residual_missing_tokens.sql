SELECT token, count(record_id) AS n_cells, count(DISTINCT record_id) AS n_records, count(DISTINCT variable)::INT AS n_columns
FROM unnest(['None', 'none', 'NONE', 'NaN', 'nan', 'N/A', 'NA', '?', ' ']) AS tokens (token)
LEFT JOIN (FROM case_records UNPIVOT (cell FOR variable IN (onset_time, {{CATEGORIES}}))) ON cell = token
GROUP BY ALL
