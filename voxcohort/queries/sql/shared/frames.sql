{readings},
frames AS (
    SELECT file_name, frame_no,
        max(reading) FILTER (track = 'f0') AS f0,
        max(reading) FILTER (track = 'amplitude') AS amplitude,
        max(reading) FILTER (track = 'energy_db') AS energy_db,
        max(reading) FILTER (track = 'f1') AS f1,
        max(reading) FILTER (track = 'f2') AS f2
    FROM readings
    GROUP BY ALL
)
