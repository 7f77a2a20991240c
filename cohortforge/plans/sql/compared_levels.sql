-- Reads a table "texts" (comparison, variable, is_first, cell) and compares each level's share on its two sides.
SELECT comparison, variable, cell, n1, n2,
       if(cell IS NULL, NULL, coalesce((p - q) / nullif(sqrt((p * (1 - p) + q * (1 - q)) / 2), 0), 0)) AS smd
FROM (
    SELECT *,
           if(cell IS NULL, 0, coalesce(n1 / nullif(sum(n1) FILTER (cell IS NOT NULL) OVER whole, 0), 0)) AS p,
           if(cell IS NULL, 0, coalesce(n2 / nullif(sum(n2) FILTER (cell IS NOT NULL) OVER whole, 0), 0)) AS q
    FROM (
        SELECT comparison, variable, cell, count(*) FILTER (is_first) AS n1, count(*) FILTER (NOT is_first) AS n2
        FROM texts GROUP BY ALL
    )
    WINDOW whole AS (PARTITION BY comparison, variable)
)
