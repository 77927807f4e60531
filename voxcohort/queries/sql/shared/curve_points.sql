{predictions},
curve_points AS (
    SELECT *, tp / (tp + fp) AS precision, tp / nullif(n_positives, 0) AS recall, fp / nullif(n_negatives, 0) AS fpr
    FROM (
        SELECT DISTINCT target, model, fold, dense_rank() OVER downwards AS point, score AS threshold,
            count(*) FILTER (truth = 1) OVER downwards AS tp,
            count(*) FILTER (truth = 0) OVER downwards AS fp,
            count(*) FILTER (truth = 1) OVER whole AS n_positives,
            count(*) FILTER (truth = 0) OVER whole AS n_negatives
        FROM predictions
        WINDOW whole AS (PARTITION BY target, model, fold),
            downwards AS (PARTITION BY target, model, fold ORDER BY score DESC)
    )
)
