WITH {followup_values},
{iqr_limits},
limits AS (
    SELECT feature, 'iqr' AS rule, low, high FROM iqr_limits
    UNION ALL
    SELECT feature, 'quantile', quantile_cont(value, 0.05), quantile_cont(value, 0.95) FROM followup_values GROUP BY ALL
),
inside AS (
    SELECT *, CASE WHEN value BETWEEN low AND high THEN value END AS inside
    FROM followup_values JOIN limits USING (feature)
    WHERE value IS NOT NULL
),
capped AS (
    SELECT *,
        CASE WHEN rule = 'iqr' OR inside < 1e6 OR max(inside) OVER (PARTITION BY feature, rule) <= 1e6
            THEN inside END AS kept
    FROM inside
)
SELECT feature, rule, count(*) AS n, count(kept) AS n_kept, low, high,
    min(kept) AS kept_min, max(kept) AS kept_max, avg(kept) AS kept_mean
FROM capped
GROUP BY ALL
