WITH cells AS (
    FROM (SELECT centre_id, COLUMNS({{[NUMERIC_PREDICTORS]}})::DOUBLE FROM {{temporal_split}})
    UNPIVOT INCLUDE NULLS (cell FOR variable IN ({{NUMERIC_PREDICTORS}}))
), sides AS (
    SELECT centre_id, variable,
           count(cell) OVER own AS centre_n, avg(cell) OVER own AS centre_mean, stddev_samp(cell) OVER own AS centre_sd,
           count(cell) OVER rest AS rest_n, avg(cell) OVER rest AS rest_mean, stddev_samp(cell) OVER rest AS rest_sd
    FROM cells
    WINDOW own AS (PARTITION BY variable, centre_id),
           rest AS (PARTITION BY variable ORDER BY centre_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP)
    QUALIFY row_number() OVER own = 1
)
SELECT *, if(centre_sd > 0 OR rest_sd > 0, (centre_mean - rest_mean) / sqrt((centre_sd ** 2 + rest_sd ** 2) / 2), 0) AS smd
FROM sides
