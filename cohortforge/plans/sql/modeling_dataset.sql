SELECT record_id, patient_id, split, (mrs90 <= 2)::INT AS mrs90_good, {{FEATURES}}
FROM {{case_features}} WHERE mrs90 IN (0, 1, 2, 3, 4, 5, 6)
