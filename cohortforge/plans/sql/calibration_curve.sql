WITH scores AS (
    SELECT model_id, y_true, unnest(['raw', 'calibrated']) AS variant, unnest([y_pred_proba, calibrated]) AS score
    FROM {{calibrated_predictions}} WHERE usable AND dataset = 'test'
), deciles AS (
    SELECT model_id, variant, [ordered[k * (len(ordered) - 1) // 10 + 1] FOR k IN range(1, 10)] AS edges
    FROM (SELECT model_id, variant, list(score ORDER BY score) AS ordered FROM scores GROUP BY ALL)
)
SELECT model_id, variant, len([edge FOR edge IN edges IF edge < score])::INT AS bin_no,
       count(*) AS n_rows, avg(score) AS mean_predicted, avg(y_true) AS observed_fraction
FROM scores JOIN deciles USING (model_id, variant) GROUP BY 1, 2, 3
