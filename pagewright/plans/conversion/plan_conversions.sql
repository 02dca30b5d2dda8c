WITH src AS (
  SELECT path, substring(path, 52) AS relative_path, modification_time, length
  FROM file_listing
  WHERE starts_with(path, 'abfss://office@docstore01.dfs.example.net/incoming/') AND (ends_with(lower(path), '.doc') OR ends_with(lower(path), '.docx'))
),
plan AS (
  SELECT path AS src, 'abfss://office@docstore01.dfs.example.net/converted/' || regexp_replace(relative_path, '((?:^|/)\.*[^/.][^/]*)\.[^./]*$', '\1') || '.pdf' AS dst, modification_time
  FROM src
)
SELECT src, dst FROM plan
