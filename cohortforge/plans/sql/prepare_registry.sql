WITH validated AS (
    SELECT * REPLACE (
        if(aspects >= 0, aspects, NULL) AS aspects,
        if(mrs_before IN (0, 1, 2, 3, 4, 5, 6), mrs_before, NULL)::INT AS mrs_before,
        if(mrs90 IN (0, 1, 2, 3, 4, 5, 6), mrs90, NULL)::INT AS mrs90
    )
    FROM {{clean_registry}} WHERE {{exclusion_step}} IS NULL
)
SELECT *,
       year(try_strptime(regexp_extract(onset_date, '^(\d{4}-\d\d-\d\d)([ T]\d\d:\d\d(:\d\d)?)?$', 1), '%Y-%m-%d'))::INT
           AS onset_year,
       (COLUMNS({{[CLINICAL]}}) IS NULL)::INT AS "\0_missing"
FROM validated
