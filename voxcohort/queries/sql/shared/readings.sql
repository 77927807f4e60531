readings AS (
    SELECT DISTINCT * FROM frame_tracks WHERE isfinite(reading)
)
