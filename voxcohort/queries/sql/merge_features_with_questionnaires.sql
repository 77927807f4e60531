WITH {readings},
files AS (
    SELECT TRY_CAST(regexp_extract(file_name, 'separated_IB-([0-9]+)_adolescent\.wav', 1) AS BIGINT) AS subject_id,
        count(DISTINCT file_name) AS n_files, min(file_name) AS file_name
    FROM frame_tracks
    GROUP BY subject_id
)
SELECT row_id, subject_id, coalesce(n_files, 0) AS n_files, file_name,
    avg(reading) FILTER (track = 'f0') AS f0_mean,
    avg(reading) FILTER (track = 'energy_db') AS energy_db_mean,
    avg(reading) FILTER (track = 'zcr') AS zcr_mean,
    CASE WHEN isfinite(pq16_sum) THEN pq16_sum END AS pq16_sum
FROM baseline_wave
LEFT JOIN files USING (subject_id)
LEFT JOIN readings USING (file_name)
GROUP BY ALL
