WITH {predictions}
SELECT *, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (
    SELECT target, model, make_timestamp(epoch_us(scored_at))::DATE AS day,
        count(*) FILTER (truth = 1 AND score >= 0.5) AS tp,
        count(*) FILTER (truth = 0 AND score < 0.5) AS tn,
        count(*) FILTER (truth = 0 AND score >= 0.5) AS fp,
        count(*) FILTER (truth = 1 AND score < 0.5) AS fn
    FROM predictions
    GROUP BY ALL
)
