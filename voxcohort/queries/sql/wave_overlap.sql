WITH {baseline_values},
{followup_values},
items AS (
    SELECT 'subjects' AS kind, subject_id::VARCHAR AS item, 1 AS wave FROM baseline_wave
    UNION SELECT 'subjects', subject_id::VARCHAR, 2 FROM followup_wave
    UNION SELECT 'features', substr(feature, 10), 1 FROM baseline_values
    UNION SELECT 'features', substr(feature, 4), 2 FROM followup_values
)
SELECT kind,
    count(*) FILTER (waves IN (1, 3)) AS n_baseline,
    count(*) FILTER (waves IN (2, 3)) AS n_followup,
    count(*) FILTER (waves = 3) AS n_common,
    count(*) FILTER (waves = 1) AS n_baseline_only,
    count(*) FILTER (waves = 2) AS n_followup_only
FROM (SELECT kind, item, sum(wave) AS waves FROM items WHERE item IS NOT NULL GROUP BY ALL)
GROUP BY ALL
