WITH RECURSIVE kept AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), components AS (
    SELECT vec_id, unnest(range(64)) AS dimension, unnest(point) AS x FROM kept
), starts AS (
    SELECT vec_id, row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1 AS cluster FROM kept QUALIFY cluster < 40
), centroids(round, cluster, dimension, value) AS (
    SELECT 0, cluster, dimension, x FROM starts JOIN components USING (vec_id)
    UNION ALL
    SELECT round + 1, cluster, dimension, coalesce(mean, value)
    FROM centroids
    LEFT JOIN (
        SELECT cluster, dimension, floor(sum(x) / count(*))::BIGINT AS mean
        FROM (
            SELECT vec_id, cluster FROM components JOIN centroids USING (dimension) GROUP BY vec_id, cluster
            QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY sum((x - value) * (x - value)), cluster) = 1
        ) JOIN components USING (vec_id)
        GROUP BY ALL
    ) USING (cluster, dimension)
    WHERE round < 5
), members AS (
    SELECT vec_id, cluster, sum((x - value) * (x - value))::BIGINT AS distance
    FROM components JOIN centroids USING (dimension) WHERE round = 5 GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
), digests AS (
    SELECT cluster, sha256(string_agg(value, ',' ORDER BY dimension)) AS centroid_sha256
    FROM centroids WHERE round = 5 GROUP BY ALL
)
SELECT vec_id, cluster::INT AS cluster, distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM members JOIN digests USING (cluster)
