segments AS (
    SELECT *, row_number() OVER (PARTITION BY rec_id ORDER BY start_s, end_s) AS segment_no,
        nullif(sqrt(list_dot_product(vector, vector)), 0) AS norm
    FROM (
        SELECT DISTINCT rec_id, start_s, end_s, embedding::DOUBLE[] AS vector
        FROM voice_segments
        WHERE isfinite(end_s) AND 0 <= start_s AND start_s < end_s
            AND len(embedding) = 32 AND len(list_filter(embedding, lambda entry: isfinite(entry))) = 32
    )
),
roles AS (
    SELECT own.*, list_dot_product(own.vector, anchor.vector) / (own.norm * anchor.norm) AS cosine,
        CASE WHEN cosine > 0.6 THEN 'interviewer' ELSE 'patient' END AS role
    FROM segments AS own
    JOIN segments AS anchor ON own.rec_id = anchor.rec_id AND anchor.segment_no = 1
)
