predictions AS (
    SELECT target_name AS target, model_name AS model, fold, truth, score, scored_at
    FROM model_scores
    WHERE truth IN (0, 1) AND isfinite(score)
)
