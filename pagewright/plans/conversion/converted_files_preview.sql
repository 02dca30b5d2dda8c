WITH u AS (SELECT path, length, substring(path, 53) AS rest FROM file_listing WHERE starts_with(path, 'abfss://office@docstore01.dfs.example.net/converted/')),
e AS (
  SELECT path, rest AS name, length::BIGINT AS size FROM u WHERE strpos(rest, '/') = 0
  UNION ALL
  SELECT DISTINCT 'abfss://office@docstore01.dfs.example.net/converted/' || split_part(rest, '/', 1) || '/' AS path, split_part(rest, '/', 1) || '/' AS name, 0::BIGINT AS size
  FROM u WHERE strpos(rest, '/') > 0
)
SELECT path, name, size FROM e ORDER BY name LIMIT 25
