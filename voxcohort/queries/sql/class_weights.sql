WITH {followup_targets},
{complete_values},
sizes AS (
    SELECT target, count(*) FILTER (complete AND label = 0) AS n0, count(*) FILTER (complete AND label = 1) AS n1
    FROM (SELECT *, row_id IN (SELECT row_id FROM complete_values) AS complete FROM followup_targets)
    GROUP BY ALL
)
SELECT *, least(n0, n1) AS minority, minority > 0 AS eligible,
    CASE WHEN eligible THEN (n0 + n1) / (2 * n0) END AS balanced_0,
    CASE WHEN eligible THEN (n0 + n1) / (2 * n1) END AS balanced_1,
    CASE WHEN eligible THEN n0 / n1 END AS ratio,
    CASE WHEN ratio > 1.5 THEN ratio WHEN eligible THEN 1 END AS gated
FROM sizes
