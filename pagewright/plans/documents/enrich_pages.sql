WITH d AS (
  SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name, sha256(path) AS doc_id, try(decode(content)) AS t
  FROM doc_files WHERE ends_with(path, '.pdf') AND octet_length(content) > 0
),
p AS (
  SELECT doc_id, path, file_name, unnest(string_split(t, chr(12))) AS page_text_raw,
         CAST(generate_subscripts(string_split(t, chr(12)), 1) - 1 AS INTEGER) AS page_num
  FROM d WHERE t IS NOT NULL
)
SELECT doc_id, page_num, CAST(length(page_text_raw) AS INTEGER) AS page_text_len, path, file_name,
       CASE WHEN regexp_matches(path, '^abfss://([^@]+)@([^.]+)\.dfs\.example\.net/(.+)$') THEN 'https://' || regexp_extract(path, '^abfss://([^@]+)@([^.]+)\.dfs\.example\.net/(.+)$', 2) || '.blob.example.net/' || regexp_extract(path, '^abfss://([^@]+)@([^.]+)\.dfs\.example\.net/(.+)$', 1) || '/' || regexp_extract(path, '^abfss://([^@]+)@([^.]+)\.dfs\.example\.net/(.+)$', 3) END AS pdf_url,
       trim(regexp_replace(page_text_raw, '[ \t\n\x{0b}\f\r]+', ' ', 'g'), ' ') AS page_text_clean
FROM p
