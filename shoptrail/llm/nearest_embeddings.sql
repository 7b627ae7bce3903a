WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scored AS (
    SELECT query.vec_id AS query_id, found.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.vector, found.vector)]), 0)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS found ON found.vec_id <> query.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
