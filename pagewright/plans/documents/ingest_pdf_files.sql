SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name, modification_time, length, sha256(path) AS doc_id
FROM doc_files
WHERE ends_with(path, '.pdf')
