-- Every case with its indicators and products.
SELECT *, (COLUMNS({{[CLINICAL]}}) IS NULL)::INT AS "\0_missing",
       age * admission_nihss AS age_x_nihss,
       onset_to_puncture_min * admission_nihss AS onset_to_puncture_min_x_nihss,
       age * onset_to_puncture_min AS age_x_onset_to_puncture_min
FROM {{temporal_split}}
