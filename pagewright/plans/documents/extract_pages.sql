WITH d AS (
  SELECT sha256(path) AS doc_id, try(decode(content)) AS t
  FROM doc_files WHERE ends_with(path, '.pdf') AND octet_length(content) > 0
),
p AS (SELECT doc_id, unnest(string_split(t, chr(12))) AS page, generate_subscripts(string_split(t, chr(12)), 1) AS i FROM d WHERE t IS NOT NULL)
SELECT doc_id, CAST(i - 1 AS INTEGER) AS page_num, page AS page_text_raw, CAST(length(page) AS INTEGER) AS page_text_len
FROM p
