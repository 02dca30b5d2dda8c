WITH src AS (
  SELECT path, substring(path, 52) AS relative_path, modification_time, length
  FROM file_listing
  WHERE starts_with(path, 'abfss://office@docstore01.dfs.example.net/incoming/') AND (ends_with(lower(path), '.doc') OR ends_with(lower(path), '.docx'))
),
plan AS (
  SELECT path AS src, 'abfss://office@docstore01.dfs.example.net/converted/' || regexp_replace(relative_path, '((?:^|/)\.*[^/.][^/]*)\.[^./]*$', '\1') || '.pdf' AS dst, modification_time
  FROM src
),
outs AS (SELECT path, modification_time AS out_time FROM file_listing WHERE starts_with(path, 'abfss://office@docstore01.dfs.example.net/converted/') AND ends_with(lower(path), '.pdf')),
ranked AS (SELECT dst, src, modification_time, row_number() OVER (PARTITION BY dst ORDER BY modification_time DESC, src ASC) AS rn,
                  max(modification_time) OVER (PARTITION BY dst) AS src_time FROM plan),
best AS (SELECT dst, src, src_time FROM ranked WHERE rn = 1)
SELECT o.path, CASE WHEN b.dst IS NULL THEN 'orphan' ELSE 'stale' END AS problem, b.src
FROM outs o LEFT JOIN best b ON o.path = b.dst
WHERE b.dst IS NULL OR o.out_time < b.src_time
