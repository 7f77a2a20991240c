SELECT variable, lost_text, count(*) AS n_rows, count(DISTINCT centre_id) AS n_centres
FROM {{normalised_entries}} UNPIVOT (lost_text FOR variable IN ({{MEASURES}}, {{BINARIES}}))
WHERE if(
    variable IN {{[BINARIES]}},
    lower(lost_text) NOT IN ('yes', 'ano', '1', 'true', 'y', 'no', 'ne', '0', 'false', 'n'),
    NOT regexp_full_match(lost_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        OR NOT coalesce(isfinite(try_cast(lost_text AS DOUBLE)), false)
)
GROUP BY ALL
