baseline_targets AS (
    SELECT row_id, 'ysr_93_98_' || right(name, 2) AS target, subject_id, coalesce(bool_or(flag = 1), false)::INT AS label
    FROM (SELECT row_id, subject_id, COLUMNS('^ysr_9[38]_..$') FROM baseline_wave)
    UNPIVOT INCLUDE NULLS (flag FOR name IN (COLUMNS('^ysr_')))
    GROUP BY ALL
    UNION ALL
    SELECT row_id, name || '_binary', subject_id,
        coalesce(
            isfinite(score) AND score > median(score) FILTER (isfinite(score)) OVER (PARTITION BY name), false
        )::INT
    FROM (SELECT row_id, subject_id, COLUMNS('^ysr_s..$') FROM baseline_wave)
    UNPIVOT INCLUDE NULLS (score FOR name IN (COLUMNS('^ysr_')))
)
