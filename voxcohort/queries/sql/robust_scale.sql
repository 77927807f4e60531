WITH {complete_values},
scaling AS (
    SELECT feature, median(value) AS center,
        coalesce(nullif(quantile_cont(value, 0.75) - quantile_cont(value, 0.25), 0), 1) AS spread
    FROM complete_values
    GROUP BY ALL
    HAVING min(value) < max(value)
)
SELECT row_id, feature, center, spread, (value - center) / spread AS scaled
FROM complete_values JOIN scaling USING (feature)
