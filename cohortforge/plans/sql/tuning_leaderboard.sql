SELECT (row_number() OVER (ORDER BY round(objective, 12) DESC, trial_no))::INT AS rank_no, *
FROM (
    SELECT round_no AS trial_no, avg(auc) AS mean_auc, avg(brier) AS mean_brier, mean_auc - 0.75 * mean_brier AS objective
    FROM {{cv_fold_metrics}} WHERE phase = 'tune' GROUP BY round_no HAVING count(*) = 5 AND count(auc) = 5
)
QUALIFY rank_no <= 5
