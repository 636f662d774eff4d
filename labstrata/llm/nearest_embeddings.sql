WITH codes AS (
    SELECT vec_id, array_to_string([if(x > 0 AND NOT isnan(x), '1', '0') FOR x IN embedding], '') AS signs
    FROM embeddings
    WHERE len(embedding) > 0
),
padded AS (SELECT vec_id, rpad(signs, (max(length(signs)) OVER ())::INTEGER, '0') AS code FROM codes),
pairs AS (
    SELECT query.vec_id AS query_id, item.vec_id AS neighbor_id, hamming(query.code, item.code)::INTEGER AS distance
    FROM padded AS query, padded AS item
    WHERE query.vec_id % 50 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id))::INTEGER AS rank,
    neighbor_id,
    distance
FROM pairs
QUALIFY rank <= 10
