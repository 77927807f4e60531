WITH {turns},
marked AS (
    SELECT *, coalesce(start_ms > max(end_ms) OVER earlier + 20000, true) AS opens
    FROM turns
    WINDOW earlier AS (
        PARTITION BY rec_id, speaker ORDER BY start_ms, end_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT rec_id, speaker, min(start_ms) AS start_ms, max(end_ms) AS end_ms, count(*) AS n_turns
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY rec_id, speaker ORDER BY start_ms, end_ms) AS island FROM marked)
GROUP BY rec_id, speaker, island
