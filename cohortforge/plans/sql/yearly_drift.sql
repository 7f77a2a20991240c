WITH cases AS {{temporal_split}}, sided AS (
    SELECT *, onset_year < comparison AS is_first
    FROM cases
    JOIN (SELECT DISTINCT onset_year AS comparison FROM cases WHERE onset_year > (SELECT min(onset_year) FROM cases))
      ON onset_year <= comparison
), numbers AS (
    FROM (SELECT comparison, is_first, COLUMNS({{[NUMERIC_PREDICTORS]}})::DOUBLE FROM sided)
    UNPIVOT INCLUDE NULLS (cell FOR variable IN ({{NUMERIC_PREDICTORS}}))
), texts AS (
    FROM sided UNPIVOT INCLUDE NULLS (cell FOR variable IN ({{CATEGORY_PREDICTORS}}))
), sizes AS (
    SELECT comparison, count(*) FILTER (is_first) AS rows1, count(*) FILTER (NOT is_first) AS rows2 FROM sided GROUP BY ALL
)
SELECT comparison AS onset_year, variable, n1 AS earlier_n, n2 AS year_n,
       1 - n1 / rows1 AS earlier_missing, 1 - n2 / rows2 AS year_missing, smd
FROM {{compared_variables}} JOIN sizes USING (comparison)
