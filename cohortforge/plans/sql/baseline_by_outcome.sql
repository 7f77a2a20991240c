WITH sided AS (
    SELECT *, 0 AS comparison, mrs90_good = 1 AS is_first FROM {{modeling_dataset}} WHERE split = 'train'
), numbers AS (
    FROM (SELECT comparison, is_first, COLUMNS({{[NUMERIC_FEATURES]}})::DOUBLE FROM sided)
    UNPIVOT INCLUDE NULLS (cell FOR variable IN ({{NUMERIC_FEATURES}}))
), texts AS (
    FROM sided UNPIVOT INCLUDE NULLS (cell FOR variable IN ({{CATEGORY_PREDICTORS}}))
)
SELECT variable, kind, n1 AS good_n, mean1 AS good_mean, sd1 AS good_sd, n2 AS poor_n, mean2 AS poor_mean, sd2 AS poor_sd, smd
FROM {{compared_variables}}
