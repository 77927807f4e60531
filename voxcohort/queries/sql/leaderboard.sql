WITH {results}
SELECT run_id, target, model, CASE WHEN contains(target, '_binary') THEN 'median' ELSE 'clinical' END AS family,
    row_number() OVER (PARTITION BY target ORDER BY roc_auc DESC NULLS LAST, run_id, model) AS position, roc_auc, f1
FROM results
