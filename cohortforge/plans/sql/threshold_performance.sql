SELECT model_id, threshold, count(*) AS n,
       count(*) FILTER (positive AND y_true = 1) AS tp, count(*) FILTER (positive AND y_true = 0) AS fp,
       count(*) FILTER (NOT positive AND y_true = 0) AS tn, count(*) FILTER (NOT positive AND y_true = 1) AS fn,
       tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity, tp / nullif(tp + fp, 0) AS ppv,
       tn / nullif(tn + fn, 0) AS npv, (tp + tn) / n AS accuracy, (tp + fp) / n AS proportion_positive
FROM (
    SELECT *, calibrated >= threshold - 1e-12 AS positive
    FROM (SELECT *, unnest([0.3, 0.5, 0.7])::DOUBLE AS threshold FROM {{calibrated_predictions}})
    WHERE usable AND dataset = 'test'
)
GROUP BY model_id, threshold
