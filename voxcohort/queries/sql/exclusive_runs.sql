WITH {timeline},
handovers AS (
    SELECT *, max(end_ms) OVER (PARTITION BY rec_id) AS last_ms
    FROM timeline
    QUALIFY speakers IS DISTINCT FROM lag(speakers) OVER (PARTITION BY rec_id ORDER BY start_ms)
)
SELECT rec_id, 'exact' AS mode, start_ms, end_ms, speakers[1] AS speaker FROM timeline WHERE n_speakers = 1
UNION ALL
SELECT rec_id, 'bridged', start_ms, coalesce(lead(start_ms) OVER (PARTITION BY rec_id ORDER BY start_ms), last_ms - 1),
    speakers[1]
FROM handovers
QUALIFY n_speakers = 1
