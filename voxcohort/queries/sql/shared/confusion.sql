{predictions},
confusion AS (
    SELECT target, model, fold,
        count(*) FILTER (truth = 1 AND score >= 0.5) AS tp,
        count(*) FILTER (truth = 0 AND score < 0.5) AS tn,
        count(*) FILTER (truth = 0 AND score >= 0.5) AS fp,
        count(*) FILTER (truth = 1 AND score < 0.5) AS fn
    FROM predictions
    GROUP BY ALL
)
