{roles},
centroids AS (
    SELECT rec_id, role, dimension, n_segments,
        coalesce(mean / nullif(sqrt(sum(mean * mean) OVER (PARTITION BY rec_id, role)), 0), 0) AS component
    FROM (
        SELECT rec_id, role, dimension, count(*) AS n_segments, avg(coalesce(vector[dimension] / norm, 0)) AS mean
        FROM (SELECT *, unnest(range(1, 33))::INT AS dimension FROM roles)
        GROUP BY ALL
    )
)
