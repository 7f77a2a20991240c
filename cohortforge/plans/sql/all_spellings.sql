-- Every raw spelling of every category with what the text steps make of it.
WITH counted AS (
    SELECT variable, raw_text, count(*) AS n_rows,
           regexp_replace(replace(raw_text, chr(160), ' '),
                          '^[\x09-\x0d\x{85}\p{Z}]+|[\x09-\x0d\x{85}\p{Z}]+$', '', 'g') AS trimmed
    FROM registry_raw UNPIVOT (raw_text FOR variable IN ({{CATEGORIES}})) GROUP BY ALL
)
SELECT variable, raw_text,
       nullif(regexp_replace(coalesce(mapped_value, trimmed), '(?i)^(none|na|n/a|nan|\?)$', ''), '') AS cleaned_text,
       raw_value IS NOT NULL AS translated, n_rows
FROM counted LEFT JOIN value_map ON trimmed = raw_value
