SELECT variable, (row_number() OVER (PARTITION BY variable ORDER BY count(*) DESC, level_text NULLS LAST))::INT AS rank_no,
       level_text, count(*) AS n_records, count(*) / (SELECT count(*) FROM case_records) AS record_share
FROM case_records UNPIVOT INCLUDE NULLS (level_text FOR variable IN (
    etiology, procedure_type, anesthesia, ivt_different_hospital, sex, hemisphere, occlusion_site
))
GROUP BY variable, level_text QUALIFY rank_no <= 15
