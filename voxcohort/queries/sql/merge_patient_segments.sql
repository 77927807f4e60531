WITH {patient_segments},
marked AS (
    SELECT *, coalesce(start_s - lag(end_s) OVER (PARTITION BY rec_id ORDER BY segment_no) > 20, true) AS opens
    FROM patient_segments
    WHERE cosine >= 0.6
)
SELECT rec_id, span_no, min(start_s) AS start_s, last(end_s ORDER BY segment_no) AS end_s, count(*) AS n_segments
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY rec_id ORDER BY segment_no) AS span_no FROM marked)
GROUP BY ALL
