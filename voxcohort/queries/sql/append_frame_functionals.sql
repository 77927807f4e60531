WITH {readings},
centred AS (
    SELECT *, regexp_extract(file_name, 'separated_IB-([0-9]+)_adolescent\.wav', 1) AS subject,
        reading - avg(reading) OVER (PARTITION BY file_name, track) AS deviation
    FROM readings
)
SELECT file_name, track, subject, count(*) AS n,
    avg(reading) AS mean, stddev_pop(reading) AS std, min(reading) AS min, max(reading) AS max,
    CASE WHEN min(reading) < max(reading) THEN avg(deviation ^ 3) / avg(deviation ^ 2) ^ 1.5 END AS skew,
    CASE WHEN min(reading) < max(reading) THEN avg(deviation ^ 4) / avg(deviation ^ 2) ^ 2 - 3 END AS kurtosis
FROM centred
WHERE subject <> ''
GROUP BY ALL
