WITH {readings}
SELECT file_name, track, count(*) AS n, max(frame_no) AS last_frame,
    avg(reading) AS mean, stddev_pop(reading) AS std, min(reading) AS min, max(reading) AS max
FROM readings
GROUP BY ALL
