WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id, list_inner_product(asked.vector, found.vector)::BIGINT AS score
    FROM vectors AS asked
    JOIN vectors AS found ON found.vec_id <> asked.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
