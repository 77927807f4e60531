{turns},
slices AS (
    SELECT rec_id, at_ms, lead(at_ms) OVER (PARTITION BY rec_id ORDER BY at_ms) AS until_ms
    FROM (SELECT rec_id, start_ms AS at_ms FROM turns UNION SELECT rec_id, end_ms FROM turns)
),
spoken AS (
    SELECT rec_id, at_ms, until_ms, list_sort(list(DISTINCT speaker)) AS speakers
    FROM slices JOIN turns USING (rec_id)
    WHERE start_ms <= at_ms AND at_ms < end_ms
    GROUP BY ALL
),
timeline AS (
    SELECT rec_id, min(at_ms) AS start_ms, max(until_ms) AS end_ms, len(speakers)::INT AS n_speakers, speakers
    FROM (
        SELECT *, until_ms - sum(until_ms - at_ms) OVER (PARTITION BY rec_id, speakers ORDER BY at_ms) AS island
        FROM spoken
    )
    GROUP BY rec_id, speakers, island
)
