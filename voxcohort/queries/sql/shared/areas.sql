areas AS (
    SELECT target, model, fold, n_positives, n_negatives,
        sum((fpr - last_fpr) * (recall + last_recall) / 2) AS roc_auc,
        sum((recall - last_recall) * precision) AS pr_auc,
        sum((recall - last_recall) * (precision + last_precision) / 2) AS pr_trapezoid
    FROM (
        SELECT *, lag(fpr, 1, 0) OVER along AS last_fpr, lag(recall, 1, 0) OVER along AS last_recall,
            lag(precision, 1, 1) OVER along AS last_precision
        FROM curve_points
        WINDOW along AS (PARTITION BY target, model, fold ORDER BY point)
    )
    GROUP BY ALL
)
