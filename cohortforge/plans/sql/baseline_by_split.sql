WITH sided AS (SELECT *, 0 AS comparison, split = 'train' AS is_first FROM {{temporal_split}}), numbers AS (
    FROM (SELECT comparison, is_first, COLUMNS({{[MEASURES]}} || {{[BINARIES]}})::DOUBLE FROM sided)
    UNPIVOT INCLUDE NULLS (cell FOR variable IN ({{MEASURES}}, {{BINARIES}}))
), texts AS (
    FROM (SELECT comparison, is_first, COLUMNS({{[ONSET]}} || {{[CATEGORIES]}})::VARCHAR FROM sided)
    UNPIVOT INCLUDE NULLS (cell FOR variable IN ({{ONSET}}, {{CATEGORIES}}))
)
SELECT variable, kind, n1 AS train_n, mean1 AS train_mean, sd1 AS train_sd, n2 AS test_n, mean2 AS test_mean, sd2 AS test_sd,
       smd, (row_number() OVER (ORDER BY round(abs(smd), 12) DESC NULLS LAST, variable))::INT AS smd_rank
FROM {{compared_variables}}
