{baseline_values},
{followup_values},
feature_changes AS (
    SELECT earlier.subject_id, substr(later.feature, 4) || '_diff' AS feature, later.value - earlier.value AS delta
    FROM baseline_values AS earlier
    JOIN followup_values AS later
        ON earlier.subject_id = later.subject_id AND substr(earlier.feature, 10) = substr(later.feature, 4)
    WHERE earlier.subject_id IN (SELECT subject_id FROM score_changes)
)
