-- Every normalised spelling of the reopening grade with the grade it stands for.
SELECT spelling,
       CASE WHEN bare IN ('0', '1', '2a', '2b', '2c', '3') THEN bare
            WHEN bare IN ('tici2a', 'tici2b', 'tici2c', 'tici3') THEN substr(bare, 5)
            WHEN bare IN ('2b/3', '≥2b', '=>2b') THEN '2b' END AS grade
FROM (
    SELECT DISTINCT tici AS spelling,
           regexp_replace(replace(regexp_replace(lower(tici), '[ _]', '', 'g'), 'ii', '2'), '[-–,.]', '', 'g') AS bare
    FROM {{normalised_entries}}
)
