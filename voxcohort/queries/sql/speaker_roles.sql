WITH {timeline}
SELECT rec_id, speaker, CASE WHEN first_place = 1 THEN 'interviewer' ELSE 'adolescent' END AS role,
    n_turns, first_ms, talk_ms
FROM (
    SELECT rec_id, speaker, min(place) AS first_place, count(*) AS n_turns, min(start_ms) AS first_ms
    FROM (SELECT *, row_number() OVER (PARTITION BY rec_id ORDER BY start_ms, end_ms, speaker) AS place FROM turns)
    GROUP BY ALL
)
JOIN (
    SELECT rec_id, speaker, sum(end_ms - start_ms)::BIGINT AS talk_ms
    FROM (SELECT *, unnest(speakers) AS speaker FROM timeline)
    GROUP BY ALL
) USING (rec_id, speaker)
