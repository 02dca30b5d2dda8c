WITH l AS (
  SELECT lang AS corpus, unnest(string_split_regex(text, '\r\n|\r|\n')) AS line
  FROM documents WHERE text IS NOT NULL
),
counts AS (
  SELECT corpus, word, count(*)::BIGINT AS frequency
  FROM (SELECT corpus, unnest(list_filter(string_split(regexp_replace(lower(regexp_replace(line, '[^A-Za-z0-9\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' '), lambda x: x <> '')) AS word FROM l)
  GROUP BY corpus, word
),
stops AS (SELECT DISTINCT lower(trim(word)) AS word FROM stop_words WHERE word IS NOT NULL),
content AS (SELECT * FROM counts WHERE word NOT IN (SELECT word FROM stops)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY corpus ORDER BY frequency DESC, word ASC) AS rank FROM content)
SELECT corpus AS lang, rank::INTEGER AS rank, word, frequency FROM ranked WHERE rank <= 10
