thresholds AS (
    SELECT target, model, fold, rule,
        coalesce(first(threshold ORDER BY f1 DESC, threshold) FILTER (qualifies), 0.5) AS threshold,
        max(f1) FILTER (qualifies) AS tuned_f1
    FROM (
        SELECT *, 2 * tp / (tp + fp + n_positives) AS f1,
            recall >= 0.3 AND (precision >= 0.3 OR rule = 'recall_floor') AS qualifies
        FROM (SELECT *, unnest(['both_floors', 'recall_floor']) AS rule FROM curve_points)
    )
    GROUP BY ALL
),
tuned AS (
    SELECT target, model, fold, rule, threshold, tuned_f1,
        count(*) FILTER (truth = 1 AND score >= threshold) AS tp,
        count(*) FILTER (truth = 0 AND score < threshold) AS tn,
        count(*) FILTER (truth = 0 AND score >= threshold) AS fp,
        count(*) FILTER (truth = 1 AND score < threshold) AS fn
    FROM predictions JOIN thresholds USING (target, model, fold)
    GROUP BY ALL
)
