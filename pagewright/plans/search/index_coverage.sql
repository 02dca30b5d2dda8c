SELECT coalesce(text_document_id, image_document_id) AS parent_id,
       count(text_document_id)::BIGINT AS text_items, count(image_document_id)::BIGINT AS image_items,
       count(*) FILTER (WHERE NOT (content_embedding IS NOT NULL AND len(content_embedding) = 1024 AND list_count(content_embedding) = 1024 AND list_bool_and(list_transform(content_embedding, lambda x: isfinite(x))) AND list_bool_or(list_transform(content_embedding, lambda x: x <> 0))))::BIGINT AS unsearchable_items
FROM search_index
WHERE coalesce(text_document_id, image_document_id) IS NOT NULL
GROUP BY 1
