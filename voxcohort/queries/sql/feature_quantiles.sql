WITH {baseline_values},
{followup_values}
SELECT feature, count(value) AS n, count(*) - count(value) AS n_missing, count(DISTINCT value) AS n_distinct,
    quantile_cont(value, 0.05) AS p05,
    quantile_cont(value, 0.2) AS p20,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    quantile_cont(value, 0.8) AS p80,
    quantile_cont(value, 0.95) AS p95
FROM (FROM baseline_values UNION ALL FROM followup_values)
GROUP BY ALL
