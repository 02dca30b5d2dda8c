WITH u AS (SELECT content_id, content_embedding::DOUBLE[] AS v FROM search_index WHERE (content_embedding IS NOT NULL AND len(content_embedding) = 1024 AND list_count(content_embedding) = 1024 AND list_bool_and(list_transform(content_embedding, lambda x: isfinite(x))) AND list_bool_or(list_transform(content_embedding, lambda x: x <> 0)))),
q AS (SELECT query_id, query_embedding::DOUBLE[] AS v FROM search_queries WHERE (query_embedding IS NOT NULL AND len(query_embedding) = 1024 AND list_count(query_embedding) = 1024 AND list_bool_and(list_transform(query_embedding, lambda x: isfinite(x))) AND list_bool_or(list_transform(query_embedding, lambda x: x <> 0)))),
s AS (SELECT q.query_id, u.content_id,
             list_dot_product(q.v, u.v) / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(u.v, u.v))) AS score
      FROM q, u),
vr AS (SELECT query_id, content_id, score, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, content_id) AS rk FROM s),
vec AS (SELECT query_id, rk, content_id, score FROM vr WHERE rk <= 5)
SELECT query_id, rk::INTEGER AS rank, content_id, score FROM vec
