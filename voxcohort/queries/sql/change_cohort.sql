WITH {score_changes},
{change_groups},
{feature_changes}
SELECT *
FROM change_groups
JOIN (SELECT subject_id, count(delta)::INT AS n_deltas FROM feature_changes GROUP BY ALL) USING (subject_id)
