score_changes AS (
    SELECT subject_id,
        CASE WHEN isfinite(t1_pq16_sum - pq16_sum)
            THEN t1_pq16_sum - pq16_sum END AS pq16_sum_diff,
        CASE WHEN isfinite(t1_pq14_delusions - pq14_delusions)
            THEN t1_pq14_delusions - pq14_delusions END AS pq14_delusions_diff,
        CASE WHEN isfinite(t1_pq14_hallucinations - pq14_hallucinations)
            THEN t1_pq14_hallucinations - pq14_hallucinations END AS pq14_hallucinations_diff
    FROM (SELECT * FROM baseline_wave QUALIFY count(*) OVER (PARTITION BY subject_id) = 1)
    JOIN (SELECT * FROM followup_wave QUALIFY count(*) OVER (PARTITION BY subject_id) = 1) USING (subject_id)
)
