SELECT record_id, patient_id, centre_id, onset_date, onset_time, count(*) OVER (PARTITION BY patient_id) AS n_records,
       row_number() OVER (PARTITION BY patient_id ORDER BY onset_date NULLS LAST, onset_time NULLS LAST, record_id) AS seq_no
FROM case_records QUALIFY n_records > 1
