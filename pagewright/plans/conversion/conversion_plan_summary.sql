WITH src AS (
  SELECT path, substring(path, 52) AS relative_path, modification_time, length
  FROM file_listing
  WHERE starts_with(path, 'abfss://office@docstore01.dfs.example.net/incoming/') AND (ends_with(lower(path), '.doc') OR ends_with(lower(path), '.docx'))
),
plan AS (
  SELECT path AS src, 'abfss://office@docstore01.dfs.example.net/converted/' || regexp_replace(relative_path, '((?:^|/)\.*[^/.][^/]*)\.[^./]*$', '\1') || '.pdf' AS dst, modification_time
  FROM src
),
marked AS (SELECT src, dst, dst IN (SELECT path FROM file_listing) AS ex FROM plan),
firsts AS (SELECT dst, min(src) AS first_src FROM marked WHERE NOT ex GROUP BY dst),
pend AS (
  SELECT m.src, m.dst,
         CASE WHEN ex THEN 'skipped' WHEN m.src = f.first_src THEN 'pending' ELSE 'skipped' END AS status,
         CASE WHEN ex THEN 'exists' WHEN m.src <> f.first_src THEN 'duplicate' END AS reason
  FROM marked m LEFT JOIN firsts f ON m.dst = f.dst
)
SELECT count(*)::BIGINT AS found, count(*) FILTER (WHERE reason = 'exists')::BIGINT AS skipped_existing,
       count(*) FILTER (WHERE reason = 'duplicate')::BIGINT AS skipped_duplicate,
       count(*) FILTER (WHERE status = 'pending')::BIGINT AS pending
FROM pend
