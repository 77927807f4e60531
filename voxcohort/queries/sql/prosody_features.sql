WITH {frames},
marked AS (
    SELECT *, f0 > 0 AS voiced,
        coalesce(lag(frame_no) OVER along <> frame_no - 1 OR lag(f0 > 0) OVER along <> (f0 > 0), true) AS opens
    FROM frames
    WHERE f0 IS NOT NULL
    WINDOW along AS (PARTITION BY file_name ORDER BY frame_no)
),
runs AS (
    SELECT file_name, run, voiced, count(*) AS n_frames, regr_slope(f0, frame_no * 0.025::DOUBLE) AS slope
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY file_name ORDER BY frame_no) AS run FROM marked)
    GROUP BY ALL
),
measures AS (
    SELECT file_name, 'f0' AS measure, f0 AS value FROM marked WHERE voiced
    UNION ALL SELECT file_name, 'energy_db', energy_db FROM marked WHERE voiced AND energy_db IS NOT NULL
    UNION ALL SELECT file_name, 'f0_slope', slope FROM runs WHERE voiced AND n_frames > 1
    UNION ALL
    SELECT file_name, CASE WHEN voiced THEN 'voiced_s' WHEN n_frames >= 6 THEN 'pause_s' ELSE 'unvoiced_s' END,
        n_frames * 0.025::DOUBLE
    FROM runs
)
SELECT file_name, measure, count(*) AS n,
    avg(value) AS mean, stddev_pop(value) AS std, min(value) AS min, max(value) AS max
FROM measures
GROUP BY ALL
