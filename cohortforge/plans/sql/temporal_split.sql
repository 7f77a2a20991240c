SELECT record_id, centre_id, {{REGISTRY_FIELDS}},
       year(onset_date)::INT AS onset_year, if(year(onset_date) > 2022, 'test', 'train') AS split
FROM (
    SELECT * EXCLUDE ({{MEASURES}}), if(isnan(COLUMNS({{[MEASURES]}})), NULL, COLUMNS({{[MEASURES]}})) FROM case_records
)
