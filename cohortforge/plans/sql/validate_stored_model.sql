WITH inputs AS (
    SELECT record_id AS id, * FROM {{modeling_dataset}} SEMI JOIN {{exclude_invalid_cases}} USING (record_id)
), scores AS MATERIALIZED (
    SELECT split AS grp, mrs90_good AS y, raw AS p, round(log_odds, 9) AS ranking, calibrated
    FROM {{tree_scores}} JOIN inputs USING (id)
)
SELECT grp AS split, * EXCLUDE (grp)
FROM {{judged_groups}} JOIN (
    SELECT grp, avg((calibrated - y) ** 2) AS brier_calibrated,
           -avg(ln(greatest(if(y = 1, calibrated, 1 - calibrated), 1e-15))) AS log_loss_calibrated
    FROM scores GROUP BY grp
) USING (grp)
