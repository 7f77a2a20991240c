-- One row per training record and numeric predictor.
SELECT variable, cell
FROM (SELECT COLUMNS({{[NUMERIC_PREDICTORS]}})::DOUBLE FROM {{modeling_dataset}} WHERE split = 'train')
UNPIVOT INCLUDE NULLS (cell FOR variable IN (COLUMNS(*)))
