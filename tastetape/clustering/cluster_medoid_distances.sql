WITH points AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), medoids AS (
    SELECT label, a.vec_id, a.v FROM points a JOIN points b USING (label) GROUP BY label, a.vec_id, a.v
    QUALIFY row_number() OVER (
        PARTITION BY label ORDER BY round(avg(1 - list_cosine_similarity(a.v, b.v)), 9), a.vec_id
    ) = 1
), means AS (
    SELECT a.label AS label_a, b.label AS label_b, avg(1 - list_cosine_similarity(a.v, b.v)) AS mean_distance
    FROM points a JOIN points b ON a.label < b.label GROUP BY ALL
), compared AS (
    SELECT label_a, label_b, a.vec_id AS medoid_a, b.vec_id AS medoid_b, mean_distance,
        1 - list_cosine_similarity(a.v, b.v) AS cosine, abs(unnest(a.v) - unnest(b.v)) AS gap
    FROM means JOIN medoids a ON a.label = label_a JOIN medoids b ON b.label = label_b
)
SELECT label_a, label_b, medoid_a, medoid_b, mean_distance, cosine, sqrt(sum(gap ** 2)) AS euclidean,
    sum(gap) AS manhattan, max(gap) AS chebyshev, cbrt(sum(gap ** 3)) AS minkowski3
FROM compared GROUP BY ALL
