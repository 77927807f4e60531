WITH {score_changes},
changes AS (
    SELECT measure, change FROM score_changes UNPIVOT (change FOR measure IN (COLUMNS('_diff$')))
),
bins AS (
    SELECT measure, unnest(range(1, 31))::INT AS bin,
        min(change) - 0.5 * (min(change) = max(change))::INT AS lo,
        max(change) + 0.5 * (min(change) = max(change))::INT AS hi
    FROM changes
    GROUP BY measure
)
SELECT measure, bin, lo + (bin - 1) * (hi - lo) / 30 AS bin_low, lo + bin * (hi - lo) / 30 AS bin_high,
    count(*) FILTER (least(floor(30 * (change - lo) / (hi - lo)) + 1, 30) = bin) AS n
FROM bins JOIN changes USING (measure)
GROUP BY ALL
