SELECT content_id, problem, dims FROM (
  SELECT content_id, CASE WHEN content_embedding IS NULL THEN 'missing' WHEN len(content_embedding) <> 1024 THEN 'wrong_dimension' WHEN list_count(content_embedding) < len(content_embedding) THEN 'null_element' WHEN NOT list_bool_and(list_transform(content_embedding, lambda x: isfinite(x))) THEN 'not_finite' WHEN NOT list_bool_or(list_transform(content_embedding, lambda x: x <> 0)) THEN 'zero_vector' END AS problem, len(content_embedding)::INTEGER AS dims FROM search_index
) WHERE problem IS NOT NULL
