WITH {score_changes},
{feature_changes}
SELECT * FROM feature_changes
