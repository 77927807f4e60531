{followup_values},
complete_values AS (
    SELECT * FROM followup_values QUALIFY count(value) OVER (PARTITION BY row_id) = count(*) OVER (PARTITION BY row_id)
)
