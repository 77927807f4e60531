WITH {followup_values},
terms AS (
    SELECT target_name AS target, model_name AS model, term, coefficient, center, spread
    FROM saved_models
    QUALIFY bool_and(
        isfinite(coefficient) AND (
            term = '(intercept)'
            OR coalesce(term IN (SELECT feature FROM followup_values) AND isfinite(center) AND isfinite(spread), false)
        )
    ) OVER (PARTITION BY target_name, model_name)
),
parts AS (
    SELECT target, model, row_id,
        CASE WHEN term = '(intercept)' THEN coefficient
            ELSE coefficient * (value - center) / CASE WHEN spread = 0 THEN 1 ELSE spread END
        END AS part
    FROM terms
    JOIN (
        SELECT row_id, feature AS term, value FROM followup_values
        UNION ALL SELECT row_id, '(intercept)', 1 FROM followup_wave
    ) USING (term)
)
SELECT target, model, row_id, 1 / (1 + exp(-sum(part))) AS score, (sum(part) > 0)::INT AS predicted
FROM parts
GROUP BY ALL
HAVING count(part) = count(*)
