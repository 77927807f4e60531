WITH {baseline_targets}
SELECT * FROM baseline_targets
