WITH paths AS (
    SELECT folder || '/' || name AS file_path, count(*) AS n_lines
    FROM (SELECT folder, regexp_replace(line_text, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS name FROM worklists)
    WHERE name <> ''
    GROUP BY ALL
)
SELECT file_path, n_lines, nullif(regexp_extract(file_path, 'IB-([0-9]{5,})', 1), '') AS subject, rec_id,
    CASE WHEN subject IS NULL THEN 'bad_name' WHEN rec_id IS NULL THEN 'absent' ELSE 'pending' END AS state
FROM paths
LEFT JOIN (SELECT file_path, min(rec_id) AS rec_id FROM recordings GROUP BY ALL) USING (file_path)
WHERE file_path NOT IN (SELECT file_path FROM recordings JOIN speaker_turns USING (rec_id))
