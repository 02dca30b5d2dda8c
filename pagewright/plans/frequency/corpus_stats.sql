WITH counts AS (
  SELECT corpus, word, count(*)::BIGINT AS frequency
  FROM (SELECT corpus, unnest(list_filter(string_split(regexp_replace(lower(regexp_replace(line, '[^A-Za-z0-9\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')), '^[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' '), lambda x: x <> '')) AS word FROM text_lines)
  GROUP BY corpus, word
),
stops AS (SELECT DISTINCT lower(trim(word)) AS word FROM stop_words WHERE word IS NOT NULL),
content AS (SELECT * FROM counts WHERE word NOT IN (SELECT word FROM stops)),
agg AS (SELECT corpus, count(*)::BIGINT AS d, sum(frequency)::BIGINT AS t FROM content GROUP BY corpus)
SELECT c.corpus, coalesce(d, 0)::BIGINT AS distinct_words, coalesce(t, 0)::BIGINT AS total_words,
       CASE WHEN coalesce(d, 0) = 0 THEN NULL ELSE t::DOUBLE / d END AS mean_frequency
FROM (SELECT DISTINCT corpus FROM text_lines) c LEFT JOIN agg USING (corpus)
