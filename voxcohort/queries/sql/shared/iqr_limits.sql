iqr_limits AS (
    SELECT feature, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM (
        SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
        FROM followup_values
        GROUP BY ALL
    )
)
