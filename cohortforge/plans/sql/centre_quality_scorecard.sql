WITH delivered AS (
    SELECT centre_id, count(*) AS n_rows, count(DISTINCT entry_id) AS n_entries, count(DISTINCT patient_id) AS n_patients
    FROM registry_raw GROUP BY ALL
), kept AS (
    SELECT centre_id, count(*) AS n_kept,
           avg(1 - list_count([UNPACK(COLUMNS({{[PREDICTORS]}})::VARCHAR)]) / 30) AS missing_predictor_share,
           avg(1 - mrs90_missing) AS outcome_share,
           avg(1 - onset_to_ivt_min_missing) FILTER (ivt_given = 1) AS ivt_time_share
    FROM {{prepare_registry}} GROUP BY centre_id
)
SELECT delivered.*, n_rows - coalesce(n_kept, 0) AS n_excluded, missing_predictor_share, outcome_share, ivt_time_share
FROM delivered LEFT JOIN kept USING (centre_id)
