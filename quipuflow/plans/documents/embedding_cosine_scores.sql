-- uses: usable_vectors
WITH query AS (FROM usable_vectors ORDER BY vec_id LIMIT 1)
SELECT e.vec_id,
       CASE WHEN v.norm * q.norm = 0 THEN 0 ELSE list_dot_product(v.vector, q.vector) / (v.norm * q.norm) END AS score,
       CASE WHEN v.vec_id IS NULL THEN 'unusable' WHEN q.vec_id IS NULL THEN 'length_mismatch' END AS error
FROM embeddings e LEFT JOIN usable_vectors v ON v.vec_id = e.vec_id LEFT JOIN query q ON len(q.vector) = len(v.vector)
