WITH counts AS (
  SELECT corpus, word, count(*)::BIGINT AS frequency
  FROM (SELECT corpus, unnest(list_filter(string_split(regexp_replace(lower(regexp_replace(line, '[^A-Za-z0-9\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' '), lambda x: x <> '')) AS word FROM text_lines)
  GROUP BY corpus, word
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY corpus ORDER BY frequency DESC, word ASC) AS rank FROM counts)
SELECT corpus, rank::INTEGER AS rank, word, frequency FROM ranked WHERE rank <= 10
