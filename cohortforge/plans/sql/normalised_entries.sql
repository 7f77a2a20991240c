-- The raw entries after trimming, translation and blanking of missing markers.
WITH trimmed AS (
    SELECT entry_id, centre_id, edited_at, received_at, patient_id,
           regexp_replace(replace(COLUMNS({{[ONSET]}} || {{[CLINICAL]}}), chr(160), ' '),
                          '^[\x09-\x0d\x{85}\p{Z}]+|[\x09-\x0d\x{85}\p{Z}]+$', '', 'g'),
           (SELECT map(list(raw_value), list(mapped_value)) FROM value_map) AS translations
    FROM registry_raw
), translated AS (
    SELECT entry_id, centre_id, edited_at, received_at, patient_id,
           coalesce(translations[COLUMNS({{[ONSET]}} || {{[CLINICAL]}})], COLUMNS({{[ONSET]}} || {{[CLINICAL]}}))
    FROM trimmed
)
SELECT entry_id, centre_id, edited_at, received_at, patient_id,
       nullif(regexp_replace(COLUMNS({{[ONSET]}} || {{[CLINICAL]}}), '(?i)^(none|na|n/a|nan|\?)$', ''), '')
FROM translated
