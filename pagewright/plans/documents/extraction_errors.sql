SELECT sha256(path) AS doc_id, path, 'not a readable document: content is not valid UTF-8' AS error
FROM doc_files
WHERE ends_with(path, '.pdf') AND octet_length(content) > 0 AND try(decode(content)) IS NULL
