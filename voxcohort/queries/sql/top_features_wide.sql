WITH {top_features}
SELECT target, model,
    coalesce(names[1], '') AS feature_1, coalesce(names[2], '') AS feature_2, coalesce(names[3], '') AS feature_3,
    weights[1] AS coef_1, weights[2] AS coef_2, weights[3] AS coef_3, coalesce(short_names, '') AS short_names
FROM (SELECT DISTINCT target_name AS target, model_name AS model FROM saved_models)
LEFT JOIN (
    SELECT target, model, list(feature ORDER BY place) AS names, list(coefficient ORDER BY place) AS weights,
        string_agg(
            CASE WHEN contains(feature, '_') THEN array_to_string(string_split(feature, '_')[3:], '_') ELSE feature END,
            ', ' ORDER BY place
        ) AS short_names
    FROM top_features
    GROUP BY ALL
) USING (target, model)
