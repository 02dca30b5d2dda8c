SELECT query_id, problem, dims FROM (
  SELECT query_id,
         coalesce(CASE WHEN query_embedding IS NULL THEN 'missing' WHEN len(query_embedding) <> 1024 THEN 'wrong_dimension' WHEN list_count(query_embedding) < len(query_embedding) THEN 'null_element' WHEN NOT list_bool_and(list_transform(query_embedding, lambda x: isfinite(x))) THEN 'not_finite' WHEN NOT list_bool_or(list_transform(query_embedding, lambda x: x <> 0)) THEN 'zero_vector' END,
                  CASE WHEN query_text IS NULL OR regexp_replace(query_text, '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '') = '' THEN 'no_text' END) AS problem,
         len(query_embedding)::INTEGER AS dims
  FROM search_queries
) WHERE problem IS NOT NULL
