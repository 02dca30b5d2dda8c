WITH stored AS (
  SELECT coalesce(text_document_id, image_document_id) AS doc_id, count(*) AS stored_rows,
         count(DISTINCT source_sha256) AS hashes, count(source_sha256) AS hashed, any_value(source_sha256) AS hash
  FROM document_index GROUP BY 1 HAVING doc_id IS NOT NULL),
files AS (
  SELECT DISTINCT sha256(path) AS doc_id, sha256(content) AS hash
  FROM doc_files WHERE path LIKE '%.pdf'),
reasons AS (
  SELECT doc_id, coalesce(stored_rows, 0) AS stored_rows,
         CASE WHEN files.hash IS NULL THEN 'removed' WHEN stored_rows IS NULL THEN 'new'
              WHEN hashed < stored_rows OR hashes > 1 THEN 'incomplete'
              WHEN stored.hash <> files.hash THEN 'changed' ELSE 'unchanged' END AS reason
  FROM stored FULL JOIN files USING (doc_id))
SELECT doc_id,
       CASE reason WHEN 'removed' THEN 'delete' WHEN 'new' THEN 'add' WHEN 'unchanged' THEN 'keep' ELSE 'replace' END AS action,
       reason, stored_rows
FROM reasons
