followup_targets AS (
    SELECT row_id, name AS target, subject_id, CASE WHEN flag = 0 THEN 0 WHEN flag IN (1, 2) THEN 1 END AS label
    FROM (SELECT row_id, subject_id, COLUMNS('^t1_ysr_93_98_..$') FROM followup_wave)
    UNPIVOT INCLUDE NULLS (flag FOR name IN (COLUMNS('^t1_')))
    UNION ALL
    SELECT row_id, name || '_binary', subject_id,
        coalesce(
            isfinite(score) AND score > median(score) FILTER (isfinite(score)) OVER (PARTITION BY name), false
        )::INT
    FROM (SELECT row_id, subject_id, COLUMNS('^t1_ysr_s..$') FROM followup_wave)
    UNPIVOT INCLUDE NULLS (score FOR name IN (COLUMNS('^t1_')))
)
