WITH u AS (SELECT content_id, content_embedding::DOUBLE[] AS v FROM search_index WHERE (content_embedding IS NOT NULL AND len(content_embedding) = 1024 AND list_count(content_embedding) = 1024 AND list_bool_and(list_transform(content_embedding, lambda x: isfinite(x))) AND list_bool_or(list_transform(content_embedding, lambda x: x <> 0)))),
q AS (SELECT query_id, query_embedding::DOUBLE[] AS v FROM search_queries WHERE (query_embedding IS NOT NULL AND len(query_embedding) = 1024 AND list_count(query_embedding) = 1024 AND list_bool_and(list_transform(query_embedding, lambda x: isfinite(x))) AND list_bool_or(list_transform(query_embedding, lambda x: x <> 0)))),
s AS (SELECT q.query_id, u.content_id,
             list_dot_product(q.v, u.v) / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(u.v, u.v))) AS score
      FROM q, u),
vr AS (SELECT query_id, content_id, score, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, content_id) AS rk FROM s),
vec AS (SELECT query_id, rk, content_id, score FROM vr WHERE rk <= 50),
docs AS (SELECT content_id, list_filter(regexp_split_to_array(regexp_replace(lower(regexp_replace(coalesce(document_title, '') || ' ' || coalesce(content_text, ''), '[^A-Za-z0-9\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda x: x <> '') AS terms FROM search_index),
st AS (SELECT count(*)::DOUBLE AS n, avg(len(terms)) AS avgdl FROM docs),
post AS (SELECT content_id, term, dl, count(*) AS f FROM (SELECT content_id, len(terms) AS dl, unnest(terms) AS term FROM docs) GROUP BY content_id, term, dl),
dft AS (SELECT term, count(*) AS n_t FROM post GROUP BY term),
qt AS (SELECT DISTINCT query_id, term FROM (SELECT query_id, unnest(list_filter(regexp_split_to_array(regexp_replace(lower(regexp_replace(query_text, '[^A-Za-z0-9\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda x: x <> '')) AS term FROM search_queries)),
sc AS (
  SELECT qt.query_id, post.content_id,
         sum(ln(1 + (st.n - dft.n_t + 0.5) / (dft.n_t + 0.5)) * post.f * 2.2 / (post.f + 1.2 * (0.25 + 0.75 * post.dl / st.avgdl))) AS score
  FROM qt JOIN post ON qt.term = post.term JOIN dft ON qt.term = dft.term, st
  GROUP BY qt.query_id, post.content_id
),
kr AS (SELECT query_id, content_id, score, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, content_id) AS rk FROM sc WHERE score > 0),
kw AS (SELECT query_id, rk, content_id, score FROM kr WHERE rk <= 50),
f AS (SELECT query_id, content_id, sum(1.0 / (60 + rk)) AS score FROM (SELECT query_id, content_id, rk FROM vec UNION ALL SELECT query_id, content_id, rk FROM kw) GROUP BY query_id, content_id),
fr AS (SELECT query_id, content_id, score, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, content_id) AS rk FROM f)
SELECT query_id, rk::INTEGER AS rank, content_id, score FROM fr WHERE rk <= 5
