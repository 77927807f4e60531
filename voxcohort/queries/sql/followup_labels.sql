WITH {followup_targets}
SELECT * FROM followup_targets
