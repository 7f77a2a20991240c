SELECT unnest([
    {step_no: 1, step_name: 'raw_registry', description: 'Entries delivered by the centres.', n_patients: n_raw},
    {step_no: 2, step_name: 'cleaned', description: 'Entries with translated and typed values.', n_patients: n_raw},
    {step_no: 3, step_name: 'valid', description: 'Entries without impossible times or scores.', n_patients: n_kept},
    {step_no: 4, step_name: 'validated', description: 'Valid entries with wrong values blanked.', n_patients: n_kept},
    {step_no: 5, step_name: 'split_annotated', description: 'Validated entries labelled as train or test.',
     n_patients: n_kept},
    {step_no: 6, step_name: 'mrs90_observed', description: 'Labelled entries whose outcome at day 90 is known.',
     n_patients: n_observed}
], recursive := true)
FROM (
    SELECT (SELECT count(*) FROM registry_raw) AS n_raw, count(*) AS n_kept, count(mrs90) AS n_observed
    FROM {{prepare_registry}}
)
