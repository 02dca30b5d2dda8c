WITH d AS (
  SELECT sha256(path) AS doc_id, try(decode(content)) AS t
  FROM doc_files WHERE ends_with(path, '.pdf') AND octet_length(content) > 0
),
p AS (SELECT doc_id, unnest(string_split(t, chr(12))) AS page, generate_subscripts(string_split(t, chr(12)), 1) AS i FROM d WHERE t IS NOT NULL)
SELECT doc_id, count(*)::INTEGER AS pages,
       count(*) FILTER (WHERE length(trim(regexp_replace(page, '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ')) = 0)::INTEGER AS blank_pages,
       sum(length(page))::BIGINT AS text_len, max(length(page))::INTEGER AS longest_page
FROM p GROUP BY doc_id
