SELECT * EXCLUDE (n, useful), min(useful) OVER curve AS useful_low, max(useful) OVER curve AS useful_high,
       (count(useful) OVER curve)::INT AS n_useful
FROM (SELECT *, if(net_benefit_model > greatest(net_benefit_all, 0) + 1e-12, threshold, NULL) AS useful FROM {{decision_curve}})
WINDOW curve AS (PARTITION BY model_id)
QUALIFY threshold IN (0.2, 0.3, 0.4, 0.5)
