-- The clinical direction of the features that have one.
SELECT * FROM (VALUES ('age', -1), ('admission_nihss', -1), ('onset_to_puncture_min', -1), ('glycemia', -1), ('aspects', 1))
    AS signs (feature, direction)
