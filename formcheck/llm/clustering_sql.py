"""DuckDB query for embedding clustering, using a brute-force nearest-centroid search."""

_ASSIGN = """
assigned_{n} AS MATERIALIZED (
    SELECT vec_id, vector, cluster,
        list_sum([(vector[i] - centroid[i]) * (vector[i] - centroid[i]) FOR i IN range(1, 65)])
            ::BIGINT AS distance
    FROM vectors, centroids_{n}
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY distance, cluster) = 1
)"""

_UPDATE_CENTROIDS = """
centroids_{next} AS MATERIALIZED (
    SELECT cluster, coalesce(moved, centroid) AS centroid
    FROM centroids_{n} LEFT JOIN (
        SELECT cluster, list(((total - (total % n + n) % n) // n)::BIGINT ORDER BY i) AS moved
        FROM (
            SELECT cluster, i, sum(vector[i]) AS total, count(*) AS n
            FROM assigned_{n}, range(1, 65) AS positions(i) GROUP BY ALL
        ) GROUP BY cluster
    ) USING (cluster)
)"""

_ROUNDS = ",".join(
    f"{_ASSIGN},{_UPDATE_CENTROIDS}".format(n=n, next=n + 1) for n in range(3)
)

EMBEDDING_CLUSTERS = f"""
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id,
        [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
centroids_0 AS MATERIALIZED (
    SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id), vector) - 1)::INT AS cluster,
        vector AS centroid
    FROM vectors QUALIFY cluster < 16
),{_ROUNDS},{_ASSIGN.format(n=3)}
SELECT vec_id, cluster, distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned_3 JOIN centroids_3 USING (cluster)
"""
