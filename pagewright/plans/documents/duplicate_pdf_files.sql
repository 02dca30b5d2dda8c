WITH c AS (SELECT sha256(content) AS content_hash, path FROM doc_files WHERE ends_with(path, '.pdf') AND length > 0),
g AS (SELECT content_hash, count(*)::INTEGER AS copies, min(path) AS first_path FROM c GROUP BY content_hash HAVING count(*) > 1)
SELECT c.content_hash, c.path, g.copies, c.path = g.first_path AS keeper
FROM c JOIN g USING (content_hash)
