results AS (
    SELECT DISTINCT run_id, target_name AS target, model_name AS model,
        CASE WHEN isfinite(f1_mean) THEN f1_mean END AS f1_mean,
        CASE WHEN isfinite(roc_auc) THEN roc_auc END AS roc_auc,
        CASE WHEN isfinite(pr_auc) THEN pr_auc END AS pr_auc,
        CASE WHEN isfinite(f1) THEN f1 END AS f1,
        CASE WHEN isfinite(precision_at_recall) THEN precision_at_recall END AS precision_at_recall
    FROM model_results
)
