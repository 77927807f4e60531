SELECT rec_id, octet_length(wav_bytes) AS size, CASE WHEN size = 0 THEN 'rejected' ELSE 'complete' END AS status,
    (size + 16383) // 16384 AS n_chunks, size + 28 * n_chunks AS stored_bytes,
    CASE WHEN size > 0 THEN sha256(wav_bytes) END AS restored_sha256
FROM recordings
