SELECT model_id, threshold, count(*) AS n,
       avg(if(calibrated >= threshold - 1e-12, benefit, 0)) AS net_benefit_model,
       avg(benefit) AS net_benefit_all, 0::DOUBLE AS net_benefit_none
FROM (
    SELECT *, if(y_true = 1, 1, -threshold / (1 - threshold)) AS benefit
    FROM (SELECT *, unnest(range(5, 80, 5)) / 100 AS threshold FROM {{calibrated_predictions}})
    WHERE usable AND dataset = 'test'
)
GROUP BY model_id, threshold
