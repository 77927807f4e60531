turns AS (
    SELECT DISTINCT rec_id, speaker, trunc(start_s * 1000)::BIGINT AS start_ms, trunc(end_s * 1000)::BIGINT AS end_ms
    FROM speaker_turns
    WHERE isfinite(start_s) AND isfinite(end_s)
        AND 0 <= trunc(start_s * 1000) AND trunc(start_s * 1000) < trunc(end_s * 1000)
)
