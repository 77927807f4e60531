WITH {baseline_targets},
{followup_targets},
{score_changes},
{change_groups},
all_targets AS (
    SELECT target, 'baseline' AS cohort, label FROM baseline_targets
    UNION ALL SELECT target, 'followup', label FROM followup_targets
    UNION ALL SELECT target, 'change', label
    FROM change_groups UNPIVOT INCLUDE NULLS (label FOR target IN (COLUMNS('^group_')))
)
SELECT target, cohort,
    count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 0) AS negatives,
    count(*) FILTER (label IS NULL) AS missing,
    count(label) AS non_null,
    avg(label) AS share
FROM all_targets
GROUP BY ALL
