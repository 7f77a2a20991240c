-- Reads a table "scores" (grp, y, p, ranking) and gives all metrics per group, the AUC from mid-ranks.
SELECT grp, count(*) AS n, sum(y)::BIGINT AS n_good,
       (sum(y * mid_rank) - n_good * (n_good + 1) / 2) / nullif(n_good * (n - n_good), 0) AS roc_auc,
       avg(precision_here) FILTER (y = 1) AS average_precision,
       avg(((p >= 0.5) = (y = 1))::INT) AS accuracy,
       coalesce(2 * count(*) FILTER (p >= 0.5 AND y = 1) / nullif(count(*) FILTER (p >= 0.5) + n_good, 0), 0) AS f1,
       avg((p - y) ** 2) AS brier,
       -avg(ln(if(y = 1, q, 1 - q))) AS log_loss
FROM (
    SELECT grp, y, p, least(greatest(p, 1e-15), 1 - 1e-15) AS q,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(y) OVER (PARTITION BY grp ORDER BY ranking DESC) AS precision_here
    FROM scores WINDOW rising AS (PARTITION BY grp ORDER BY ranking)
)
GROUP BY grp
