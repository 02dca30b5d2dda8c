WITH broken AS (SELECT * FROM search_index WHERE CASE WHEN content_embedding IS NULL THEN 'missing' WHEN len(content_embedding) <> 1024 THEN 'wrong_dimension' WHEN list_count(content_embedding) < len(content_embedding) THEN 'null_element' WHEN NOT list_bool_and(list_transform(content_embedding, lambda x: isfinite(x))) THEN 'not_finite' WHEN NOT list_bool_or(list_transform(content_embedding, lambda x: x <> 0)) THEN 'zero_vector' END IS NOT NULL),
ids AS (SELECT content_id AS id FROM broken UNION SELECT text_document_id FROM broken UNION SELECT image_document_id FROM broken)
SELECT content_id, text_document_id, image_document_id, document_title, content_text, content_path,
       location_metadata.page_number::INTEGER AS page_number
FROM search_index
WHERE content_id IN (SELECT id FROM ids WHERE id IS NOT NULL) OR text_document_id IN (SELECT id FROM ids WHERE id IS NOT NULL)
   OR image_document_id IN (SELECT id FROM ids WHERE id IS NOT NULL)
