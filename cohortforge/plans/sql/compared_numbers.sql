-- Reads a table "numbers" (comparison, variable, is_first, cell) and compares its two sides.
SELECT comparison, variable,
       count(cell) FILTER (is_first) AS n1, avg(cell) FILTER (is_first) AS mean1, stddev_samp(cell) FILTER (is_first) AS sd1,
       count(cell) FILTER (NOT is_first) AS n2, avg(cell) FILTER (NOT is_first) AS mean2,
       stddev_samp(cell) FILTER (NOT is_first) AS sd2,
       if(sd1 > 0 OR sd2 > 0, (mean1 - mean2) / sqrt((sd1 * sd1 + sd2 * sd2) / 2), 0) AS smd
FROM numbers GROUP BY comparison, variable
