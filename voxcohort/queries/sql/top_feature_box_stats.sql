WITH {top_features},
{followup_targets},
{followup_values},
{iqr_limits},
kept AS (
    SELECT target, feature, label, value,
        quantile_cont(value, 0.25) OVER own AS q1, median(value) OVER own AS median,
        quantile_cont(value, 0.75) OVER own AS q3
    FROM (SELECT DISTINCT target, feature FROM top_features)
    JOIN followup_values USING (feature)
    JOIN followup_targets USING (target, row_id)
    JOIN iqr_limits USING (feature)
    WHERE label IS NOT NULL AND value BETWEEN low AND high
    WINDOW own AS (PARTITION BY target, feature, label)
)
SELECT target, feature, label, count(*) AS n, q1, median, q3,
    least(q1, min(value) FILTER (value >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
    greatest(q3, max(value) FILTER (value <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
    count(*) FILTER (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM kept
GROUP BY target, feature, label, q1, median, q3
