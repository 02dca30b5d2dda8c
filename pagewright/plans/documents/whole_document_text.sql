WITH d AS (
  SELECT sha256(path) AS doc_id, try(decode(content)) AS t
  FROM doc_files WHERE ends_with(path, '.pdf') AND octet_length(content) > 0
)
SELECT doc_id, CAST(len(string_split(t, chr(12))) AS INTEGER) AS pages, CAST(length(t) AS BIGINT) AS text_len,
       array_to_string(string_split(t, chr(12)), chr(10)) AS text
FROM d WHERE t IS NOT NULL
