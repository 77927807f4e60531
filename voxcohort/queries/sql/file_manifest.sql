WITH folders AS (
    SELECT array_to_string(parts[:depth], '/') AS folder
    FROM (
        SELECT parts, unnest(range(1, len(parts))) AS depth
        FROM (SELECT string_split(file_path, '/') AS parts FROM recordings)
    )
    GROUP BY ALL
    HAVING count(*) = (SELECT count(*) FROM recordings)
)
SELECT rec_id, root, substr(file_path, length(root) + 2) AS rel_name, octet_length(wav_bytes) AS size,
    size > 0 AS sendable
FROM (SELECT *, (SELECT max(folder) FROM folders) AS root FROM recordings)
