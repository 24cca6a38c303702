-- uses: usable_vectors
WITH scores AS (
    SELECT a.vec_id, b.vec_id AS hit_id,
           coalesce(list_dot_product(a.vector, b.vector) / nullif(a.norm * b.norm, 0), 0) AS score
    FROM usable_vectors a JOIN usable_vectors b ON len(a.vector) = len(b.vector) AND a.vec_id != b.vec_id
)
SELECT vec_id, (row_number() OVER (PARTITION BY vec_id ORDER BY round(score, 9) DESC, hit_id))::INT AS hit_rank,
       hit_id, score
FROM scores QUALIFY hit_rank <= 4
