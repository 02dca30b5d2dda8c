WITH d AS (
  SELECT sha256(path) AS doc_id, try(decode(content)) AS t
  FROM doc_files WHERE ends_with(path, '.pdf') AND octet_length(content) > 0
),
w AS (SELECT doc_id, replace(t, chr(12), chr(10)) AS text FROM d WHERE t IS NOT NULL),
n AS (SELECT doc_id, trim(regexp_replace(text, '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ') AS nt FROM w),
k AS (SELECT doc_id, nt, greatest(1, CAST(ceil((length(nt) - 200) / 1800.0) AS INTEGER)) AS k FROM n WHERE length(nt) > 0),
c AS (SELECT doc_id, nt, unnest(range(k)) AS i FROM k)
SELECT doc_id, CAST(i AS INTEGER) AS chunk_index, trim(substring(nt, CAST(i * 1800 + 1 AS BIGINT), 2000), ' ') AS content FROM c
