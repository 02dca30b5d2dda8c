WITH d AS (
  SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name, sha256(path) AS doc_id, try(decode(content)) AS t
  FROM doc_files WHERE ends_with(path, '.pdf') AND octet_length(content) > 0
),
p AS (
  SELECT doc_id, path, file_name, unnest(string_split(t, chr(12))) AS page_text_raw,
         CAST(generate_subscripts(string_split(t, chr(12)), 1) - 1 AS INTEGER) AS page_num
  FROM d WHERE t IS NOT NULL
),
n AS (SELECT doc_id, page_num, file_name, path, trim(regexp_replace(page_text_raw, '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ') AS nt FROM p),
k AS (SELECT doc_id, page_num, file_name, path, nt, greatest(1, CAST(ceil((length(nt) - 150) / 1050.0) AS INTEGER)) AS k FROM n WHERE length(nt) > 0),
c AS (SELECT doc_id, page_num, file_name, path, nt, unnest(range(k)) AS i FROM k)
SELECT sha256(doc_id || '||' || page_num::VARCHAR || '||text||' || i::VARCHAR) AS id, doc_id, page_num, file_name,
       CASE WHEN regexp_matches(path, '^abfss://([^@]+)@([^.]+)\.dfs\.example\.net/(.+)$') THEN 'https://' || regexp_extract(path, '^abfss://([^@]+)@([^.]+)\.dfs\.example\.net/(.+)$', 2) || '.blob.example.net/' || regexp_extract(path, '^abfss://([^@]+)@([^.]+)\.dfs\.example\.net/(.+)$', 1) || '/' || regexp_extract(path, '^abfss://([^@]+)@([^.]+)\.dfs\.example\.net/(.+)$', 3) END AS pdf_url, CAST(i AS INTEGER) AS chunk_index, trim(substring(nt, CAST(i * 1050 + 1 AS BIGINT), 1200), ' ') AS content
FROM c
