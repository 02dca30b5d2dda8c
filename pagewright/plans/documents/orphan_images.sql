SELECT path, page_num, image_kind, image_index
FROM raw_images
WHERE path NOT IN (SELECT path FROM doc_files WHERE ends_with(path, '.pdf'))
