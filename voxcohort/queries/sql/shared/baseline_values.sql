baseline_values AS (
    SELECT row_id, subject_id, feature, CASE WHEN isfinite(cell) THEN cell END AS value
    FROM (SELECT row_id, subject_id, COLUMNS('^baseline_.*_(mean|std|min|max|skew|kurtosis)$') FROM baseline_wave)
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS('^baseline_')))
)
