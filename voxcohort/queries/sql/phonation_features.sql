WITH {frames},
voiced AS (
    SELECT *, f0 - lag(f0) OVER (PARTITION BY file_name ORDER BY frame_no) AS df0
    FROM frames
    WHERE f0 > 0 AND amplitude > 0
),
measures AS (
    SELECT file_name, df0, df0 - lag(df0) OVER along AS ddf0,
        100 * abs(df0) / max(f0) OVER whole AS jitter,
        100 * abs(amplitude - lag(amplitude) OVER along) / max(amplitude) OVER whole AS shimmer,
        CASE WHEN count(*) OVER five = 5 THEN 100 * abs(f0 - avg(f0) OVER five) / avg(f0) OVER whole END AS ppq,
        CASE WHEN count(*) OVER eleven = 11
            THEN 100 * abs(amplitude - avg(amplitude) OVER eleven) / avg(amplitude) OVER whole END AS apq,
        energy_db AS log_energy
    FROM voiced
    WINDOW whole AS (PARTITION BY file_name),
        along AS (PARTITION BY file_name ORDER BY frame_no),
        five AS (PARTITION BY file_name ORDER BY frame_no ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING),
        eleven AS (PARTITION BY file_name ORDER BY frame_no ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
)
SELECT file_name, measure, count(*) AS n,
    avg(value) AS mean, stddev_pop(value) AS std, min(value) AS min, max(value) AS max
FROM measures UNPIVOT (value FOR measure IN (df0, ddf0, jitter, shimmer, ppq, apq, log_energy))
GROUP BY ALL
