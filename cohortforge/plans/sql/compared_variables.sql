-- Reads the tables "numbers" and "texts" and gives one comparison per variable.
SELECT *, 'numeric' AS kind FROM {{compared_numbers}}
UNION ALL BY NAME
SELECT comparison, variable, 'categorical' AS kind,
       sum(if(cell IS NULL, 0, n1))::BIGINT AS n1, sum(if(cell IS NULL, 0, n2))::BIGINT AS n2,
       coalesce(first(smd ORDER BY cell) FILTER (abs(smd) >= largest - 1e-12), 0) AS smd
FROM (SELECT *, max(abs(smd)) OVER (PARTITION BY comparison, variable) AS largest FROM {{compared_levels}})
GROUP BY comparison, variable
