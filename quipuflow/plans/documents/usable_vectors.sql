SELECT vec_id, embedding::DOUBLE[] AS vector, sqrt(list_sum([x * x FOR x IN vector])) AS norm
FROM embeddings WHERE len(embedding) > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
