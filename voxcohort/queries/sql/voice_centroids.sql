WITH {centroids}
SELECT * FROM centroids
