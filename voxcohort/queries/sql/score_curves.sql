WITH {curve_points}
SELECT * EXCLUDE (n_positives, n_negatives) FROM curve_points
UNION
SELECT target, model, fold, 0, NULL, 0, 0, 1, 0 * recall, 0 * fpr FROM curve_points
