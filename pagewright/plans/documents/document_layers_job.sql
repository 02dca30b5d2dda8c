WITH r AS (
  SELECT *, sha256(path) AS doc_id, coalesce(nullif(lower(ext), ''), 'bin') AS e,
         coalesce(octet_length(image_bytes), 0)::BIGINT AS byte_length,
         printf('%04d', page_num) AS p4
  FROM raw_images
),
n AS (
  SELECT *, CASE WHEN image_kind = 'embedded' THEN 'p' || p4 || '_embedded_' || coalesce(image_index::VARCHAR, '') || '.' || e
                 ELSE 'page_' || p4 || '.png' END AS image_name
  FROM r
),
img AS (
  SELECT CASE WHEN image_kind = 'embedded'
              THEN sha256(doc_id || '||' || page_num::VARCHAR || '||embedded||' || coalesce(xref::VARCHAR, '') || '||' || image_name || '||' || byte_length::VARCHAR)
              ELSE sha256(doc_id || '||' || page_num::VARCHAR || '||page_render||' || image_name || '||' || byte_length::VARCHAR) END AS image_id,
         doc_id, page_num::INTEGER AS page_num, image_kind, image_name, p4,
         CASE WHEN image_kind <> 'embedded' THEN 'image/png' WHEN e = 'png' THEN 'image/png' WHEN e IN ('jpg', 'jpeg') THEN 'image/jpeg' ELSE 'application/octet-stream' END AS image_mime,
         coalesce(width, 0)::INTEGER AS width, coalesce(height, 0)::INTEGER AS height, byte_length, image_bytes
  FROM n
),
cat AS (SELECT sha256(path) AS doc_id, path FROM doc_files WHERE ends_with(path, '.pdf')),
si AS (
  SELECT img.*, cat.path,
         CASE WHEN image_kind = 'page_render' THEN 'abfss://images@docstore01.dfs.example.net/' || img.doc_id || '/page_' || p4 || '.png'
              ELSE 'abfss://images@docstore01.dfs.example.net/' || img.doc_id || '/embedded/p' || p4 || '_' || image_id || '.' ||
                   coalesce(nullif(lower(regexp_extract(image_name, '\.([A-Za-z0-9]+)$', 1)), ''), 'png') END AS image_abfss_path
  FROM img LEFT JOIN cat ON img.doc_id = cat.doc_id
),
d AS (
  SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name, sha256(path) AS doc_id, try(decode(content)) AS t
  FROM doc_files WHERE ends_with(path, '.pdf') AND octet_length(content) > 0
),
p AS (
  SELECT doc_id, path, file_name, unnest(string_split(t, chr(12))) AS page_text_raw,
         CAST(generate_subscripts(string_split(t, chr(12)), 1) - 1 AS INTEGER) AS page_num
  FROM d WHERE t IS NOT NULL
),
pn AS (SELECT doc_id, page_num, path, trim(regexp_replace(page_text_raw, '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ') AS nt FROM p),
k AS (SELECT doc_id, page_num, path, nt, greatest(1, CAST(ceil((length(nt) - 150) / 1050.0) AS INTEGER)) AS k FROM pn WHERE length(nt) > 0),
c AS (SELECT doc_id, page_num, path, nt, unnest(range(k)) AS i FROM k),
ii AS (SELECT sha256(doc_id || '||' || page_num::VARCHAR || '||image||' || image_id) AS id, doc_id, page_num, image_id,
       image_kind, image_name, image_mime, CASE WHEN regexp_matches(image_abfss_path, '^abfss://([^@]+)@([^.]+)\.dfs\.example\.net/(.+)$') THEN 'https://' || regexp_extract(image_abfss_path, '^abfss://([^@]+)@([^.]+)\.dfs\.example\.net/(.+)$', 2) || '.blob.example.net/' || regexp_extract(image_abfss_path, '^abfss://([^@]+)@([^.]+)\.dfs\.example\.net/(.+)$', 1) || '/' || regexp_extract(image_abfss_path, '^abfss://([^@]+)@([^.]+)\.dfs\.example\.net/(.+)$', 3) END AS image_url, CASE WHEN regexp_matches(path, '^abfss://([^@]+)@([^.]+)\.dfs\.example\.net/(.+)$') THEN 'https://' || regexp_extract(path, '^abfss://([^@]+)@([^.]+)\.dfs\.example\.net/(.+)$', 2) || '.blob.example.net/' || regexp_extract(path, '^abfss://([^@]+)@([^.]+)\.dfs\.example\.net/(.+)$', 1) || '/' || regexp_extract(path, '^abfss://([^@]+)@([^.]+)\.dfs\.example\.net/(.+)$', 3) END AS pdf_url
FROM si)
SELECT sha256(doc_id || '||' || page_num::VARCHAR || '||text||' || i::VARCHAR) AS id, doc_id, page_num, 'text' AS item_type,
       trim(substring(nt, CAST(i * 1050 + 1 AS BIGINT), 1200), ' ') AS content, CAST(NULL AS VARCHAR) AS image_url, CASE WHEN regexp_matches(path, '^abfss://([^@]+)@([^.]+)\.dfs\.example\.net/(.+)$') THEN 'https://' || regexp_extract(path, '^abfss://([^@]+)@([^.]+)\.dfs\.example\.net/(.+)$', 2) || '.blob.example.net/' || regexp_extract(path, '^abfss://([^@]+)@([^.]+)\.dfs\.example\.net/(.+)$', 1) || '/' || regexp_extract(path, '^abfss://([^@]+)@([^.]+)\.dfs\.example\.net/(.+)$', 3) END AS pdf_url
FROM c
UNION ALL
SELECT id, doc_id, page_num, 'image' AS item_type, CAST(NULL AS VARCHAR) AS content, image_url, pdf_url FROM ii
