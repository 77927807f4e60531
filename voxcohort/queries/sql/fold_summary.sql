WITH {curve_points},
{areas},
{tuned},
folds AS (
    SELECT *,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
        list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy,
        CASE WHEN tp / nullif(tp + fn, 0) >= 0.7 THEN tp / (tp + fp) END AS precision_at_recall
    FROM areas JOIN tuned USING (target, model, fold)
    WHERE rule = 'both_floors'
)
SELECT target, model, count(*)::INT AS n_folds,
    avg(f1) AS f1_mean, stddev_pop(f1) AS f1_std,
    avg(balanced_accuracy) AS balanced_accuracy_mean, stddev_pop(balanced_accuracy) AS balanced_accuracy_std,
    avg(roc_auc) AS roc_auc_mean, stddev_pop(roc_auc) AS roc_auc_std,
    avg(pr_auc) AS pr_auc_mean, stddev_pop(pr_auc) AS pr_auc_std,
    avg(precision_at_recall) AS precision_at_recall_mean, avg(threshold) AS threshold_mean,
    avg(tp) AS tp_mean, avg(tn) AS tn_mean, avg(fp) AS fp_mean, avg(fn) AS fn_mean
FROM folds
GROUP BY ALL
