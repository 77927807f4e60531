WITH {results}
SELECT DISTINCT results.*, tp, tn, fp, fn, selected_features,
    list_transform(
        importances,
        lambda entry: CASE WHEN entry IS NOT NULL THEN
            struct_pack(feature_name := entry.feature_name, gain := CASE WHEN isfinite(entry.gain) THEN entry.gain END)
        END
    ) AS importances,
    nullif(error_text, '') AS error_text, saved_at
FROM results
JOIN model_results ON results.run_id = model_results.run_id AND target = target_name AND model = model_name
