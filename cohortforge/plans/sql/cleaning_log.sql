WITH cleaned AS {{clean_registry}}, present AS (
    SELECT * FROM (SELECT count(*) AS row_count, count(COLUMNS({{[REGISTRY_FIELDS]}})) FROM cleaned)
    UNPIVOT (n_present FOR variable IN ({{REGISTRY_FIELDS}}))
), lost AS (
    SELECT variable, sum(n_rows)::BIGINT AS n FROM {{coercion_losses}} GROUP BY ALL
)
SELECT variable, row_count, row_count - n_present AS n_missing, n_missing / nullif(row_count, 0) AS missing_fraction,
       if(variable IN {{[MEASURES]}}, coalesce(n, 0), NULL) AS n_coerced,
       if(variable = 'onset_to_ivt_min',
          (SELECT avg((onset_to_ivt_min IS NOT NULL)::INT) FROM cleaned WHERE ivt_given = 1), NULL) AS ivt_time_rate
FROM present LEFT JOIN lost USING (variable)
