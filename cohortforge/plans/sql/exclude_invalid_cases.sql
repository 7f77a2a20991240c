SELECT * EXCLUDE (onset_year, split) FROM {{temporal_split}} WHERE {{exclusion_step}} IS NULL
