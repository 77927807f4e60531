{centroids},
patient_segments AS (
    SELECT rec_id, segment_no, start_s, end_s,
        sum(vector[dimension] / norm * component) / nullif(sum(component * component), 0) AS cosine
    FROM roles JOIN centroids USING (rec_id, role)
    WHERE role = 'patient'
    GROUP BY ALL
)
