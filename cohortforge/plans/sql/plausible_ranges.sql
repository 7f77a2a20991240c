SELECT variable, n_present, is_binary,
       CASE WHEN q[2] != q[4] THEN q[2] WHEN q[1] != q[5] THEN q[1] ELSE q[1] - 1 END AS low_value,
       q[3] AS median_value,
       CASE WHEN q[2] != q[4] THEN q[4] WHEN q[1] != q[5] THEN q[5] ELSE q[5] + 1 END AS high_value
FROM (
    SELECT variable, count(cell) AS n_present, coalesce(bool_and(cell IN (0, 1)), false) AS is_binary,
           quantile_cont(cell, [0, 0.01, 0.5, 0.99, 1]) AS q
    FROM {{training_numbers}} GROUP BY variable
)
