WITH scores AS (
    SELECT {phase: phase, round_no: round_no, fold_no: fold_no} AS grp, y_true AS y, y_pred_proba AS p, y_pred_proba AS ranking
    FROM fold_scores WHERE y_true IN (0, 1) AND y_pred_proba BETWEEN 0 AND 1 AND NOT isnan(y_pred_proba)
)
SELECT grp.*, n, n_good, roc_auc AS auc, brier, log_loss FROM {{judged_groups}}
