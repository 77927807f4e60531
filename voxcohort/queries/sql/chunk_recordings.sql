SELECT rec_id, chunk_no, chunk_no * 16384 AS byte_offset, octet_length(chunk)::INT AS n_bytes,
    count(*) OVER (PARTITION BY rec_id) AS n_chunks, sha256(chunk) AS chunk_sha256
FROM (
    SELECT rec_id, chunk_no, wav_bytes[chunk_no * 16384 + 1:(chunk_no + 1) * 16384] AS chunk
    FROM (SELECT *, unnest(range((octet_length(wav_bytes) + 16383) // 16384)) AS chunk_no FROM recordings)
)
