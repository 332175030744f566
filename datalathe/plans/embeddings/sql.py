"""DuckDB reference queries for the embedding jobs."""

NEAREST_EXACT = """
WITH vectors AS (SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
                 WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64)
SELECT a.vec_id, row_number() OVER (PARTITION BY a.vec_id ORDER BY list_distance(a.v, b.v), b.vec_id)::INT AS place,
       b.vec_id AS neighbor_id, list_distance(a.v, b.v) ** 2 AS distance
FROM vectors a JOIN vectors b ON a.vec_id <> b.vec_id QUALIFY place <= 2
"""
