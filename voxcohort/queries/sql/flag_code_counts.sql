SELECT flag, code, count(*) AS n
FROM (
    FROM (SELECT COLUMNS('^ysr_9[38]_..$') FROM baseline_wave) UNPIVOT INCLUDE NULLS (code FOR flag IN (COLUMNS(*)))
    UNION ALL
    FROM (SELECT COLUMNS('^t1_ysr_93_98_..$') FROM followup_wave) UNPIVOT INCLUDE NULLS (code FOR flag IN (COLUMNS(*)))
)
GROUP BY ALL
