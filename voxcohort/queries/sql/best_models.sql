WITH {results},
candidates AS (
    SELECT *, 'f1_mean' AS criterion, f1_mean AS major, 0 AS minor FROM results
    UNION ALL SELECT *, 'roc_auc', roc_auc, 0 FROM results
    UNION ALL SELECT *, 'pr_auc', pr_auc, f1 FROM results
)
SELECT run_id, target, criterion, model, f1_mean, roc_auc, pr_auc, f1, precision_at_recall
FROM candidates
WHERE major IS NOT NULL AND minor IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, target, criterion ORDER BY major DESC, minor DESC, model) = 1
