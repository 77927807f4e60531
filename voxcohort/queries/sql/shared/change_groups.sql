change_groups AS (
    SELECT *,
        CASE WHEN pq16_sum_diff <= quantile_cont(pq16_sum_diff, 0.2) OVER () THEN 0
            WHEN pq16_sum_diff >= quantile_cont(pq16_sum_diff, 0.8) OVER () THEN 1
        END AS group_pq16,
        CASE WHEN pq14_delusions_diff <= quantile_cont(pq14_delusions_diff, 0.2) OVER () THEN 0
            WHEN pq14_delusions_diff >= quantile_cont(pq14_delusions_diff, 0.8) OVER () THEN 1
        END AS group_delusions,
        CASE WHEN pq14_hallucinations_diff <= quantile_cont(pq14_hallucinations_diff, 0.2) OVER () THEN 0
            WHEN pq14_hallucinations_diff >= quantile_cont(pq14_hallucinations_diff, 0.8) OVER () THEN 1
        END AS group_hallucinations
    FROM score_changes
)
