-- The cleaned entries with their timestamps.
WITH parsed AS (
    SELECT entry_id, centre_id, edited_at, received_at, patient_id, {{ONSET}}, {{CATEGORIES}}, grade,
           nullif(nullif(try_cast(
               regexp_extract(COLUMNS({{[MEASURES]}}), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE
           ), 'inf'), '-inf'),
           CASE WHEN lower(COLUMNS({{[BINARIES]}})) IN ('yes', 'ano', '1', 'true', 'y') THEN 1
                WHEN lower(COLUMNS({{[BINARIES]}})) IN ('no', 'ne', '0', 'false', 'n') THEN 0 END
    FROM {{normalised_entries}} LEFT JOIN {{graded_spellings}} ON tici = spelling
)
SELECT * EXCLUDE (grade) REPLACE (
    grade AS tici,
    if(ivt_given = 0, NULL, onset_to_ivt_min) AS onset_to_ivt_min,
    if(ivt_given = 0, 'No finding', ivt_different_hospital) AS ivt_different_hospital
)
FROM parsed
