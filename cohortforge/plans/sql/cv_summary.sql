WITH folds AS (SELECT * FROM {{cv_fold_metrics}} WHERE phase = 'repeat'),
winner AS (SELECT * FROM {{tuning_leaderboard}} WHERE rank_no = 1)
SELECT metric, count(amount)::INT AS n_folds, avg(amount) AS mean_value, if(n_folds = 1, 0, stddev_samp(amount)) AS sd,
       (SELECT count(DISTINCT fold_no) FROM folds)::INT AS n_splits,
       (SELECT count(DISTINCT round_no) FROM folds)::INT AS n_repeats,
       (SELECT count(DISTINCT round_no) FROM fold_scores WHERE phase = 'tune')::INT AS n_trials,
       (SELECT trial_no FROM winner) AS best_trial, (SELECT objective FROM winner) AS best_value
FROM unnest(['auc', 'brier', 'log_loss']) AS metrics (metric)
LEFT JOIN (FROM folds UNPIVOT (amount FOR metric IN (auc, brier, log_loss))) USING (metric)
GROUP BY metric
